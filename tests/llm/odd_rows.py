# Invented texts with everything that tends to break text jobs.
ODD = [
    (None, "no id here at all", "a"), (101, None, "a"), (102, "", None), (103, " \n\t ", "b"),
    (104, "x", None), (105, "é ü  ñ\r\n\x85 tail", "b"), (105, "é ü  ñ\r\n\x85 tail", "b"), (106, "long " * 30_000, "b"),
]
