"""Model metadata and refresh history for the edge-case tenant, with many tied timestamps."""

from tests.awkward.dice import COMMON_NAMES, ITEM_IDS, WORKSPACES
from tests.support import at, uid

_MODEL_IDS = ITEM_IDS[:4]

# Event time offsets in minutes. Some are exactly a week apart, and one falls in a DST gap.
_START_MINUTES = [*range(0, 28 * 1440, 1440), 150]


def model_metadata(rng):
    for model_id in _MODEL_IDS:
        for object_id in range(50):
            yield {
                "model_id": model_id,
                "rowset": "TABLES" if object_id < 20 else "PARTITIONS",
                "object_id": object_id,
                "table_id": rng.randrange(24),
                # The last two names sort in opposite orders by code point and by UTF-16 code unit.
                "object_name": rng.pick(
                    None, *COMMON_NAMES, "📈", "\N{FULLWIDTH TILDE}"
                ),
                "refreshed_time": rng.usually(at(rng.choice(_START_MINUTES)), None),
                "modified_time": rng.usually(at(rng.choice(_START_MINUTES)), None),
            }


def generate_refresh_observations(rng):
    for refresh_no in range(200):
        model_id = rng.choice(_MODEL_IDS)
        start = rng.choice(_START_MINUTES)
        for observation_no in range(rng.randint(1, 3)):
            yield {
                "refresh_id": uid(("refresh", refresh_no)),
                "model_id": model_id,
                "workspace_id": rng.choice(WORKSPACES),
                "refresh_type": rng.pick("Scheduled", "Other", None),
                "start_time": at(start),
                "end_time": at(start + rng.pick(-1, 0, 1.2345, 150, 200)),
                "refresh_status": rng.usually(
                    rng.pick("Completed", "Failed"), "Unknown", "failed"
                ),
                "error_code": rng.pick(None, "Timeout", "timeout"),
                "seen_at": at(start + observation_no),
            }
