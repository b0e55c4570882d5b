"""Small inputs that several tests share."""


def rating_log_rows():
    """The small rating log of the similarity cases: seq, user, item, score text."""
    return [
        (1, "a", "m1", "2"),
        (2, "c", "m1", "oops"),
        (3, "a", "m1", "8.9"),
        (4, "a", "m2", "6"),
        (5, "b", "m1", "8"),
        (6, "b", "m2", "6"),
        (7, "b", "m3", "1"),
        (8, "c", "m1", "7"),
        (9, "c", "m2", "7"),
        (10, "d", "m1", "8"),
        (11, "e", "m2", "6"),
        (12, "f", "m1", "3"),
        (13, "g", "m2", "1"),
        (14, "h", "a", "0"),
        (15, "i", "m3", "25"),
    ]
