"""Tests for the runlens library."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
