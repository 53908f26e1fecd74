"""Code books of the football event log: coded columns to named 0/1 flags.

Each entry maps a source column to (flag name, codes, split by side). Flags marked as
split by side feed the per-minute table as ``home_<name>`` / ``away_<name>`` with any
leading ``is_`` removed.
"""

from __future__ import annotations

# event_type codes: (flag, codes, split by side)
EVENT_TYPE_FLAGS = [
    ("is_announcement", [0], False),
    ("is_attempt", [1], True),
    ("is_corner", [2], True),
    ("is_foul", [3], True),
    ("is_yellow_card", [4], True),
    ("is_second_yellow_card", [5], False),
    ("is_red_card", [6], True),
    ("is_substitution", [7], False),
    ("is_free_kick_won", [8], True),
    ("is_offside", [9], True),
    ("is_hand_ball", [10], True),
    ("is_penalty_conceded", [11], True),
]

# event_type2 codes
EVENT_TYPE2_FLAGS = [
    ("is_key_pass", [12], True),
    ("is_failed_through_ball", [13], False),
    ("is_sending_off", [14], False),
    ("is_own_goal", [15], True),
]

# shot_place codes
SHOT_PLACE_FLAGS = [
    ("shot_corner", [3, 4, 12, 13], True),
    ("shot_central", [5, 11], True),
    ("shot_off_target", [1, 6, 8, 9, 10], True),
    ("shot_hit_bar", [7], True),
    ("shot_blocked", [2], True),
]

# shot_outcome codes
SHOT_OUTCOME_FLAGS = [
    ("is_on_target", [1], True),
    ("is_off_target", [2], True),
    ("is_blocked", [3], True),
    ("is_hit_bar", [4], True),
]

# situation codes
SITUATION_FLAGS = [
    ("is_open_play", [1], False),
    ("is_set_piece", [2], False),
    ("is_corner_situation", [3], False),
    ("is_free_kick", [4], False),
]

# bodypart codes
BODYPART_FLAGS = [
    ("shot_right_foot", [1], False),
    ("shot_left_foot", [2], False),
    ("shot_head", [3], False),
]

# location codes
LOCATION_FLAGS = [
    ("is_box_zone", [3, 9, 10, 11, 12, 13, 14], True),
    ("is_left_wing_zone", [4], True),
    ("is_right_wing_zone", [5], True),
    ("is_long_range_zone", [15, 16, 17, 18], True),
    ("is_attacking_half", [1], True),
    ("is_difficult_angle", [6, 7, 8], True),
]

# assist_method codes
ASSIST_FLAGS = [
    ("assist_none", [0], False),
    ("assist_pass", [1], True),
    ("assist_cross", [2], True),
    ("assist_headed_pass", [3], True),
    ("assist_through_ball", [4], True),
]

CODE_BOOKS = {
    "event_type": EVENT_TYPE_FLAGS,
    "event_type2": EVENT_TYPE2_FLAGS,
    "shot_place": SHOT_PLACE_FLAGS,
    "shot_outcome": SHOT_OUTCOME_FLAGS,
    "situation": SITUATION_FLAGS,
    "bodypart": BODYPART_FLAGS,
    "location": LOCATION_FLAGS,
    "assist_method": ASSIST_FLAGS,
}

# Box zone and pressure definitions used by minute features.
BOX_ZONE_CODES = [3, 9, 10, 11, 12, 13, 14]


def side_name(flag_name: str) -> str:
    """Flag name as used in side-split columns: a leading ``is_`` is removed."""
    return flag_name[3:] if flag_name.startswith("is_") else flag_name


def side_split_flags() -> list[tuple[str, str, list[int]]]:
    """(source column, flag name, codes) for every flag split by side."""
    out = []
    for source, book in CODE_BOOKS.items():
        for name, codes, split in book:
            if split:
                out.append((source, name, codes))
    return out
