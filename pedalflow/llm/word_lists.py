"""Word lists shared by the quality rules and the page block rules."""

# The most common function words of each supported language, in alphabetical order.
STOP_WORDS_BY_LANGUAGE = {
    "de": "als auch auf aus das dem den der des die ein eine es für im in ist mit nicht sich sie und von zu",
    "en": "a an and are as at be but by for from had has have he in is it not of on or she that the they this to "
    "was we were which with you",
    "es": "al como con de del el en es la las lo los más no para por que se su un una y",
    "fr": "à au avec ce dans de des du en est et il la le les ne par pas pour que qui sur un une",
}
STOP_WORDS = frozenset(" ".join(STOP_WORDS_BY_LANGUAGE.values()).split())

# Common English insults, in alphabetical order. Callers should supply their own blocklist in production.
INSULTS = frozenset(
    "bastard clown cretin disgusting dumb idiot imbecile jerk loser moron pathetic scum stupid trash worthless".split()
)
