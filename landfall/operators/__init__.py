"""Domain-agnostic DataFrame operators. Column names and sentinel values are passed as arguments."""
