"""Generic DataFrame operators, parameterised by key, time and value columns."""
