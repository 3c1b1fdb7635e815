"""Tests for concurrent writers to the same table."""

import time

import pytest

from loadbay import load
from loadbay.errors import TargetBusyError
from loadbay.jobs.upkeep import remove_repeats
from tests.support import ids, numbers


def test_lease_can_be_taken_over_only_after_expiry(spark, new_target):
    target = new_target("t")
    target.lease_seconds = 2.0
    with target.writing():
        time.sleep(2.5)
        with pytest.raises(TargetBusyError):
            load(numbers(spark, 1), target)

    leases = target.leases()
    assert leases.take(lease_id := leases.current()[0]) and not leases.take(lease_id)
    target.lease_seconds = 0.2
    time.sleep(0.3)
    assert load(numbers(spark, 1), target).rows_written == 1
    assert not leases.renew(lease_id)
