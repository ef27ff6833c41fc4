"""Generic DataFrame operators that take column names as arguments and do not depend on the lab's table schemas."""
