"""Test suite for shoptrail. Set ``TEST_DATA_DIR`` to the location of the sample datasets."""
