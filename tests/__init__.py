"""Test suite for logsentry. Sample logs are read from the directory set in TEST_DATA_DIR."""
