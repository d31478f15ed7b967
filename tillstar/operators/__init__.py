"""Generic relational operators that work on named columns and contain no retail logic."""
