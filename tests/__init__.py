"""Library test suite. Sample releases are read from the directory specified by TEST_DATA_DIR."""

import pytest

pytest.register_assert_rewrite("tests.support")
