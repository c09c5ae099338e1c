from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import pfair


def brute_force_schedule(tiers):
    """Assign each block, earliest deadline first, to the first free slot at or after its release."""
    blocks = sorted(
        (
            -(-(turn + 1) * tiers.period // share),
            tier,
            member,
            turn,
            turn * tiers.period // share,
        )
        for tier, share in enumerate(tiers.shares)
        for member in range(tiers.members[tier])
        for turn in range(share)
    )
    slots = [None] * tiers.period
    for deadline, tier, member, turn, release in blocks:
        slot = slots.index(None, release)
        slots[slot] = (tier, member, turn, release, deadline, slot)
    return slots


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.tuples(st.integers(1, 40), st.integers(1, 5)), min_size=1, max_size=7),
    st.integers(1, 50),
)
def test_schedule_is_independent_of_range_size(tier_specs, range_size):
    tiers = pfair.Tiers(*map(list, zip(*tier_specs)))
    served_counts = [0] * len(tier_specs)
    schedule = []
    for start in range(0, tiers.period, range_size):
        end = min(start + range_size, tiers.period)
        schedule += tiers.turns(start, end, served_counts)
        served_counts = tiers.carried(served_counts, end, tiers.limits(start, end))
    assert schedule == brute_force_schedule(tiers)


def test_distributed_schedule_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(pfair, "RANGE_SLOTS", 37)
    tiers = pfair.Tiers([211, 40, 7, 1], [1, 2, 9, 60])
    schedule = pfair.build_schedule(spark, tiers, tiers.period, tiers.shares).collect()
    assert sorted(
        map(tuple, schedule), key=lambda row: row[-1]
    ) == brute_force_schedule(tiers)
