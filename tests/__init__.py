"""Tests for the riskfold library."""
