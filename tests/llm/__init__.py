"""Tests for the corpus operators. All texts constructed by these tests are synthetic."""
