"""Column functions: values, literals, text folding and search lexemes."""
