"""Trip filters in plain English, as dashboard users type them.

A description joins phrases with "and". Each phrase is one of the forms in ``PHRASES``,
in any letter case and spacing, and becomes an SQL predicate over timed trips; so a
description can be used wherever a predicate can.
"""

from __future__ import annotations

import re

NUMBER = r"(\d+(?:\.\d+)?)"
MORE = r"(?:longer than|more than|over|at least)"
LESS = r"(?:shorter than|less than|under|at most)"
DAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]


def _hour(m: re.Match) -> int:
    """The hour of day of a time such as ``7 am``, ``12 pm`` or ``17``."""
    return int(m[1]) % 12 + 12 * (m[2] == "pm") if m[2] else int(m[1])


# What a user may write, and the predicate that it stands for.
PHRASES = [
    (rf"{MORE} {NUMBER} miles?", lambda m: f"trip_distance {_sign(m)} {m[1]}D"),
    (rf"{LESS} {NUMBER} miles?", lambda m: f"trip_distance {_sign(m)} {m[1]}D"),
    (rf"{MORE} {NUMBER} minutes?", lambda m: f"duration_min {_sign(m)} {m[1]}D"),
    (rf"{LESS} {NUMBER} minutes?", lambda m: f"duration_min {_sign(m)} {m[1]}D"),
    (rf"dearer than {NUMBER} dollars?", lambda m: f"fare_amount > {m[1]}D"),
    (rf"cheaper than {NUMBER} dollars?", lambda m: f"fare_amount < {m[1]}D"),
    (r"from (\d{1,9})", lambda m: f"pickup_zip = {m[1]}"),
    (r"to (\d{1,9})", lambda m: f"dropoff_zip = {m[1]}"),
    (r"before (\d\d?) ?(am|pm)?", lambda m: f"hour(tpep_pickup_datetime) < {_hour(m)}"),
    (r"after (\d\d?) ?(am|pm)?", lambda m: f"hour(tpep_pickup_datetime) >= {_hour(m)}"),
    (r"on weekdays?", lambda m: "day_of_week NOT IN ('Sat', 'Sun')"),
    (r"on weekends?", lambda m: "day_of_week IN ('Sat', 'Sun')"),
    (rf"on ({'|'.join(DAYS)})s?", lambda m: f"day_of_week = '{m[1][:3].title()}'"),
]


def _sign(m: re.Match) -> str:
    more = re.match(MORE, m[0])
    return (">" if more else "<") + "=" * m[0].startswith("at ")


def english_filter(description: str | None) -> tuple[str, list[str]]:
    """The SQL predicate that a description stands for, and the phrases that nothing stands
    for. No description, or a blank one, filters nothing: its predicate is empty."""
    text = " ".join((description or "").lower().split())
    predicates, unknown = [], []
    for phrase in text.split(" and ") if text else []:
        found = ((re.fullmatch(form, phrase), predicate) for form, predicate in PHRASES)
        known = next((predicate(m) for m, predicate in found if m), None)
        if known:
            predicates.append(known)
        else:
            unknown.append(phrase)
    return " AND ".join(dict.fromkeys(predicates)), unknown


def english_predicate(description: str | None) -> str:
    """The SQL predicate that a description stands for; a ValueError names what it does not
    understand."""
    predicate, unknown = english_filter(description)
    if unknown:
        raise ValueError(f"cannot tell which trips are meant by: {', '.join(unknown)}")
    return predicate
