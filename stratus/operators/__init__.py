"""Generic DataFrame operators reused by the weather plans."""
