"""Word lists for detecting personal names and generating surrogate names."""

from __future__ import annotations

import unicodedata
from random import Random

FEMALE = "female_name"
MALE = "male_name"
UNKNOWN_GENDER = "given_name"
FAMILY = "family_name"
NAME_KINDS = [FEMALE, MALE, UNKNOWN_GENDER, FAMILY]

# Common given names that are not also everyday words, in Latin, Cyrillic and Greek scripts.
_FEMALE_NAMES = """
    alice amelia ananya anna barbara camille carmen charlotte claire deepa elena elizabeth emily
    emma fatima hannah helen ingrid isabel jane jennifer jessica julia karen katharina lakshmi laura
    linda lisa lucía margaret maria maría marie mary monika nathalie olivia patricia priya sabine
    sarah sofia sophie sunita susan
    анна екатерина елена ирина мария наталья ольга светлана татьяна юлия
    αικατερίνη βασιλική ειρήνη ελένη μαρία σοφία
"""
_MALE_NAMES = """
    ahmed alejandro amit andreas andrew anthony antonio arjun carlos charles daniel david françois
    george hans jacques james javier john josé joseph juan jürgen klaus luis matthew michael miguel
    mohammed nicolas paul peter philippe pierre rahul rajesh richard robert sanjay stefan steven
    suresh thomas vikram william wolfgang
    александр алексей андрей владимир дмитрий иван михаил николай павел сергей
    γεώργιος δημήτριος ιωάννης κωνσταντίνος νικόλαος παναγιώτης
"""
GIVEN_NAMES = {
    **dict.fromkeys(_FEMALE_NAMES.split(), FEMALE),
    **dict.fromkeys(_MALE_NAMES.split(), MALE),
}

# Titles mapped to the kind of given name that follows. A trailing period matches only if listed.
TITLES = {
    **dict.fromkeys(
        "frau madame miss mme mrs mrs. ms ms. señora smt smt. sra.".split(), FEMALE
    ),
    **dict.fromkeys("herr monsieur mr mr. señor shri sir".split(), MALE),
    **dict.fromkeys("dr dr. prof prof. professor".split(), UNKNOWN_GENDER),
    **dict.fromkeys(["госпожа", "κυρία"], FEMALE),
    **dict.fromkeys(["господин", "κύριος"], MALE),
}

# Particles that occur within a name, and capitalized words that are not part of one.
NAME_PARTICLES = (
    "al bin da de del della den der di du el ibn la le ter van von y zu".split()
)
CALENDAR_WORDS = frozenset("""monday tuesday wednesday thursday friday saturday sunday
    january february july september october november december""".split())

# Per-script components of synthetic names: consonants and vowels for the stem, then
# (feminine, masculine) suffixes for given names and family names.
CONSONANTS_AND_VOWELS = {
    "LATIN": ("bdfgklmnprstv", "aeiou"),
    "CYRILLIC": ("бвгдклмнпрст", "аеиоу"),
    "GREEK": ("βγδκλμνπρστ", "αειο"),
}
_GIVEN_NAME_SUFFIXES = {
    "LATIN": ("lia na ssa", "rt s vin"),
    "CYRILLIC": ("лия на ся", "дим рий слав"),
    "GREEK": ("λία νη ρα", "νος ρης τας"),
}
_FAMILY_NAME_SUFFIXES = {
    "LATIN": ("ley man rez son ton", "ley man rez son ton"),
    "CYRILLIC": ("кова нина рева", "ков нин рев"),
    "GREEK": ("δάκη πούλου", "δάκης πουλος"),
}
_FEMININE_FAMILY_NAME_SUFFIXES = ("а", "я", "α", "ά", "η", "ή", "ου", "ού")


def detect_script(letter: str) -> str:
    return unicodedata.name(letter, "UNNAMED").split()[0]


def generate_surrogate_name(kind: str, name: str, attempt: int, rng: Random) -> str:
    """Generate a surrogate with the same kind, gender and script as ``name``.

    The script must be in ``CONSONANTS_AND_VOWELS``. Early attempts at a given name sample from
    ``GIVEN_NAMES``; later attempts and all family names are synthetic.
    """
    script = detect_script(name[0])
    if kind == UNKNOWN_GENDER:
        kind = rng.choice([FEMALE, MALE])
    if kind != FAMILY and attempt < 3:
        candidates = [given for given, gender in GIVEN_NAMES.items() if gender == kind]
        return rng.choice(
            [given for given in candidates if detect_script(given[0]) == script]
        )
    feminine, masculine = (
        _FAMILY_NAME_SUFFIXES if kind == FAMILY else _GIVEN_NAME_SUFFIXES
    )[script]
    is_feminine = (
        name.endswith(_FEMININE_FAMILY_NAME_SUFFIXES)
        if kind == FAMILY
        else kind == FEMALE
    )
    stem = "".join(map(rng.choice, CONSONANTS_AND_VOWELS[script] * (2 + attempt // 6)))
    return stem + rng.choice((feminine if is_feminine else masculine).split())
