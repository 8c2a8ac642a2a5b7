"""Test helpers for building small log stores and comparing results."""
