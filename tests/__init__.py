"""Tests for the spinmart library."""
