"""Domain-agnostic DataFrame operators.

All are designed to tolerate data skew, so a hot key does not overload a single task.
"""
