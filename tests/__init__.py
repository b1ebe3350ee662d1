"""Tests for the formsift package."""
