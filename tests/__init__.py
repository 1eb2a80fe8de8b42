"""Tests for the ebbcast library."""
