"""Generic DataFrame operators, independent of any log family."""
