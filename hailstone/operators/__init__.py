"""Generic DataFrame operators, independent of the ride schema."""
