"""Tests for the sales mart."""
