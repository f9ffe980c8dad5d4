"""Generic DataFrame operators: keys, joins and ranking."""
