"""Tests for the shoplake library."""

import pytest

pytest.register_assert_rewrite("tests.support")
