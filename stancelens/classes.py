"""Codes and names of the four opinion classes used as labels."""

# Denies climate change, has no opinion, believes in it, shares news about it.
ANTI, NEUTRAL, PRO, NEWS = -1, 0, 1, 2

CLASS_CODES = (ANTI, NEUTRAL, PRO, NEWS)
CLASS_NAMES = ("anti", "neutral", "pro", "news")
CLASSES = dict(zip(CLASS_CODES, CLASS_NAMES))
