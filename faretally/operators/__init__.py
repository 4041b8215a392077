"""Generic DataFrame operators, parameterized by column name and independent of trips or draws."""
