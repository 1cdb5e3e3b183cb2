"""Personal name reference data for entity detection and surrogate generation, by script."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

FEMALE = "female_name"
MALE = "male_name"
UNGENDERED = "given_name"
SURNAME = "surname"
NAME_KINDS = (FEMALE, MALE, UNGENDERED, SURNAME)


class Script(NamedTuple):
    """Common names, plus letters and suffixes for generating synthetic ones. Pairs are (female, male)."""

    consonants: str
    vowels: str
    given_names: tuple[str, str]
    given_endings: tuple[str, str]
    surnames: tuple[str, str]
    surname_endings: tuple[str, str]
    # Final letters that indicate a feminine surname.
    female_finals: tuple[str, ...] = ()


_LATIN_SURNAMES = "baker carter dubois fischer garcia hughes keller lambert moreno novak ortega rossi weber"

# Common names for each script, in lower case.
SCRIPTS = {
    "LATIN": Script(
        "bcdfghjklmnprstvwz",
        "aeiou",
        (
            "alice anna barbara camille carmen charlotte claire elena elizabeth emily emma hannah isabel jane "
            "jennifer julia laura linda lucía maria maría marie mary olivia patricia sarah sophie susan",
            "andrew antonio carlos daniel david françois george hans jacques james javier john josé juan klaus "
            "luis michael miguel paul peter pierre richard robert stefan thomas william wolfgang",
        ),
        ("na", "rio"),
        (_LATIN_SURNAMES, _LATIN_SURNAMES),
        ("son", "son"),
    ),
    "CYRILLIC": Script(
        "бвгдзклмнпрстф",
        "аеиоу",
        (
            "анна екатерина елена ирина мария наталья ольга светлана татьяна юлия",
            "александр алексей андрей владимир дмитрий иван михаил николай павел сергей",
        ),
        ("на", "слав"),
        (
            "волкова кузнецова морозова попова соколова",
            "волков кузнецов морозов попов соколов",
        ),
        ("нова", "нов"),
        ("а", "я"),
    ),
    "GREEK": Script(
        "βγδζθκλμνπρτφχ",
        "αεηιο",
        (
            "αικατερίνη άννα βασιλική γεωργία δήμητρα ελένη μαρία σοφία",
            "βασίλειος γεώργιος δημήτριος ιωάννης κωνσταντίνος νικόλαος παναγιώτης χρήστος",
        ),
        ("νία", "νιος"),
        ("αντωνοπούλου βλάχου μακρή παππά", "αντωνόπουλος βλάχος μακρής παππάς"),
        ("πούλου", "πουλος"),
        ("υ", "ύ", "α", "ά", "η", "ή"),
    ),
}

# Maps each honorific to the kind of given name that follows it.
TITLES = {
    **dict.fromkeys(
        "Mrs Ms Miss Frau Madame Mme Señora Sra Госпожа госпожа Κυρία κυρία".split(),
        FEMALE,
    ),
    **dict.fromkeys(
        "Mr Herr Herrn Monsieur Señor Sr Господин господин Κύριος κύριος".split(), MALE
    ),
    **dict.fromkeys("Dr Prof".split(), UNGENDERED),
}

GIVEN_NAMES = {
    name: kind
    for script in SCRIPTS.values()
    for kind, names in zip((FEMALE, MALE), script.given_names)
    for name in names.split()
}


def detect_script(letter: str) -> Script:
    """Return the script of a letter, falling back to Latin for unsupported scripts."""
    return SCRIPTS.get(unicodedata.name(letter, "").partition(" ")[0], SCRIPTS["LATIN"])
