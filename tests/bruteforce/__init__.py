"""Pure-Python reference implementation of the warehouse using lists of dicts. It shares no code with the library.

`expected(name, data)` returns the expected rows for the library function of that name, excluding columns
with unspecified values, such as generated ids whose order is not guaranteed.
"""

from tests.bruteforce import analytics, loads, quality, runs, sources, streams

RESULTS = {
    name: function
    for module in (analytics, loads, quality, runs, sources, streams)
    for name, function in module.RESULTS.items()
}


def expected(name, data):
    return RESULTS[name](data)
