"""Labelled examples for the secret scan: random strings and ordinary identifiers, all made up by rule."""

from __future__ import annotations

import random
import string

# Parts of ordinary identifiers, paths and file names.
WORDS = """
account action active address agent alert amount answer archive array article async author backup
banner batch block board bottom branch bridge buffer build bundle button cache calendar camera
campaign cancel center change channel chapter client cloud cluster collection color column comment
common config connect content context control convert cookie counter country create current custom
daily data database default delete deploy detail device dialog digital direct display document
domain download driver dynamic editor element email enable engine entry error event example export
factory feature field file filter final folder format forward frame function future gallery general
global graph group guide handler header health height history home hotel image import index info
input install instance internal item javascript journal kernel label language large latest layout
length library license light limit link list loader local location login manager market master
matrix media member memory message method middle mobile model module monitor month native network
normal notes number object office online option order original output package page panel parent
partner password path pattern payment people performance person phone photo player point policy
popular position post power press preview price print private process product profile program
project property provider public quality query queue random range reader record region register
release remote report request resource response result return review right route sample schedule
school science scope screen script search season secret section secure select sender sequence
server service session setting shadow share shipping short signal simple single source special
standard start state static status storage store stream string student style subject submit summary
support switch system table target task team template test text theme thread thumb ticket time title
token toolbar topic total track traffic transfer travel tree trigger type update upload user value
vendor version video view visitor website weekly widget width window wizard worker world write year
""".split()
SYLLABLES = "an ber che der ein en er ge heit ich keit lich men ment ner on que ro sch sti ta ter tion tra un ver vo zu".split()
ENDINGS = ("html", "json", "png", "v2", "2024", "min", "test", "id", "01", "300x250")


def ordinary(rng: random.Random) -> str:
    """A file name, path, constant, camel-case name, numbered file or run of pronounceable syllables."""
    words = [rng.choice(WORDS) if rng.random() < 0.7 else "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(2, 5))]
    form = rng.randrange(8)
    if form == 0:
        return "".join(w.capitalize() for w in words)
    if form == 1:
        return words[0] + "".join(w.capitalize() for w in words[1:])
    if form == 2:
        return "_".join(words).upper()
    if form == 3:
        return f"{rng.randint(2000, 2030)}-{rng.randint(10, 12)}-{rng.randint(10, 31)}-" + "-".join(words)
    if form == 4:
        return "".join(words)
    if form == 5:  # numbered files and tickets
        return f"{words[0].upper()[:4]}_{rng.randint(20000101, 20301231)}_{rng.randint(0, 999999):06}" + rng.choice(("", "-" + words[1]))
    return rng.choice("/_-").join([*words, rng.choice(ENDINGS)])


def unpredictable(rng: random.Random) -> str:
    """Random characters of the alphabets that keys, hashes and encoded bytes use."""
    letters = string.ascii_letters + string.digits
    alphabet = rng.choice((letters, letters, letters + "+/", letters + "-_", "0123456789abcdef", "0123456789ABCDEF", string.ascii_lowercase + string.digits, string.ascii_uppercase + "234567"))
    return "".join(rng.choices(alphabet, k=rng.randint(16, 64)))


def labelled_strings(count: int = 8000, seed: int = 6) -> tuple[list[str], list[int]]:
    """``count`` strings and their labels, 1 for random and 0 for ordinary, half of each."""
    rng = random.Random(seed)
    labels = [i % 2 for i in range(count)]
    return [unpredictable(rng) if label else ordinary(rng) for label in labels], labels
