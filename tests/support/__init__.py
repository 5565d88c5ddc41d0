"""Test helpers: synthetic tables, comparison utilities and reference implementations."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
