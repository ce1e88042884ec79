"""Tests for the hopwright library."""
