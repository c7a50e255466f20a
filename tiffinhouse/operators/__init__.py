"""Generic DataFrame operators with no business logic. All stay distributed under heavy key skew."""
