"""Synthetic test data builders and brute-force reference implementations of the jobs."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
