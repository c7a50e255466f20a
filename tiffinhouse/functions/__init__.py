"""Column expression helpers. Most take and return Spark SQL strings, so they compose even inside array lambdas."""
