"""Generic DataFrame operators, independent of the rental domain."""
