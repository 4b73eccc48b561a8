"""Generic DataFrame operators, independent of the property sales domain."""
