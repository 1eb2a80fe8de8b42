"""Composable operators that transform DataFrames or fit state on them, independent of any specific input table."""
