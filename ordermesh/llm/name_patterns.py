"""Word lists and Java regular expressions for detecting person names."""

import re
from typing import NamedTuple


class Script(NamedTuple):
    """Letters, names and suffixes for one writing system. Word lists are space-separated."""

    consonants: str
    vowels: str
    names: dict[str, str]
    endings: dict[str, str]


# Common names and name suffixes for each script, keyed by name type and gender.
SCRIPTS = {
    "Cyrillic": Script(
        consonants="бвгдзклмнпрст",
        vowels="аеиоу",
        names={
            "given female": "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
            "given male": "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Павел Пётр Сергей",
            "family female": "Волкова Иванова Кузнецова Морозова Петрова Смирнова Соколова",
            "family male": "Волков Иванов Кузнецов Морозов Петров Смирнов Соколов",
        },
        endings={
            "given female": "на ра ла",
            "given male": "н р слав",
            "family female": "нова рина",
            "family male": "нов рин",
        },
    ),
    "Greek": Script(
        consonants="βγδθκλμνπρστ",
        vowels="αειο",
        names={
            "given female": "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Μαρία Σοφία",
            "given male": "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
            "family female": "Βλάχου Μακρή Νικολαΐδου Παπαδάκη Παπαδοπούλου",
            "family male": "Βλάχος Μακρής Νικολαΐδης Παπαδάκης Παπαδόπουλος",
        },
        endings={
            "given female": "νία ρίνη",
            "given male": "νάς ρής",
            "family female": "δάκη πούλου",
            "family male": "δάκης πουλος",
        },
    ),
    "Latin": Script(
        consonants="bdfgklmnprstv",
        vowels="aeiou",
        names={
            "given female": "Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma "
            "Hannah Isabel Jane Jennifer Julia Laura Linda Lucía Maria Marie María Mary Olivia "
            "Patricia Sabine Sarah Sophie Susan Ursula",
            "given male": "Antonio Carlos Charles Daniel David François George Hans Jacques James "
            "Javier John José Joseph Juan Jürgen Klaus Louis Michael Miguel Pablo Paul Peter "
            "Pierre Richard Robert Stefan Thomas William",
            **dict.fromkeys(
                ["family female", "family male"],
                "Baker Becker Bernard Brown Clark Dubois Fischer García Hoffmann Johnson Laurent "
                "López Miller Moreau Navarro Romero Schmidt Smith Taylor Torres Wagner Wilson",
            ),
        },
        endings={
            "given female": "na lia ra",
            "given male": "n rd s",
            **dict.fromkeys(["family female", "family male"], "son ner rez ton"),
        },
    ),
}

# Honorifics that precede a name, keyed by implied gender.
TITLES = {
    "female": "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra г-жа госпожа κυρία",
    "male": "Mr Herr Herrn Monsieur Señor Sr г-н господин κύριος",
    None: "Dr Prof",
}

GIVEN_NAMES = {
    gender: " ".join(
        script.names[f"given {gender}"] for script in SCRIPTS.values()
    ).split()
    for gender in ("female", "male")
}

# Russian grammatical case endings. Stripping one always leaves a stem of at least two letters.
CASE_ENDING = (
    "(?<=[а-яё]{2})(?:ого|ому|[оы]м|(?<=[аеи])ем|(?<=ск)им|[аеиоуыэюяйь]){1,8}$"
)

GIVEN_LEMMAS = {
    gender: [re.sub(CASE_ENDING, "", name.lower()) for name in names]
    for gender, names in GIVEN_NAMES.items()
}

# Context words suggesting that a phrase is a person, or else a place, organization or work.
SPEECH_VERBS = (
    "added argued asked explained replied said says told writes wrote dijo dit sagte"
)
PERSON_CUES = f"{SPEECH_VERBS} author colleague contact dear friend hello hi met named signed thanks"
NON_PERSON_CUES = "a an at in into near the"
NON_PERSON_NOUNS = (
    "agency airport association avenue bank center centre college commons company corp corporation "
    "council county department foundation gmbh group hospital hotel inc institute licence license "
    "ltd ministry museum party press project public river road school software square station "
    "street university"
)
# Words that are capitalized only at the start of a sentence or in a heading.
_FUNCTION_WORDS = (
    "after all also and as because before but by for from he her his how however if it its no not "
    "of on or our she that their then there these they this those to today we what when where "
    "which while who why with yesterday you your"
)
# Particles that connect the parts of a name.
_PARTICLES = "al bin da de del della den der di dos du el ibn la le ter van von zu"


def _regex_alternation(*word_lists: str) -> str:
    return f"(?iu:{'|'.join(' '.join(word_lists).split())})"


WORD_START = r"(?<![\p{L}\p{N}_])"
WORD_END = r"(?![\p{L}\p{N}_])"

# Matches a capitalized or all-caps word.
WORD = (
    r"(?:\p{Lu}(?:['’]\p{Lu})?\p{Ll}++(?:-?\p{Lu}\p{Ll}++)*+|\p{Lu}(?:['’-]?\p{Lu})++)"
)
WHOLE_WORD = f"{WORD_START}{WORD}{WORD_END}"
LOWER_CASE_WORD = rf"{WORD_START}\p{{Ll}}++"

_ALL_TITLES = " ".join(TITLES.values()).split()
# Exclude "MS", which is far more often an unrelated abbreviation than the title "Ms".
_TITLE_FORMS = {
    form for t in _ALL_TITLES for form in (t, t.capitalize(), t.upper())
} - {"MS"}
_TITLE = rf"(?:{'|'.join(sorted(_TITLE_FORMS))})\.? "
_NAME_STOPWORDS = _regex_alternation(
    PERSON_CUES, NON_PERSON_CUES, NON_PERSON_NOUNS, _FUNCTION_WORDS
)
_NAME_PART = f"(?!{_NAME_STOPWORDS}{WORD_END}|{_TITLE}){WORD}{WORD_END}"
_NAME_CONNECTORS = rf"(?:(?:{_PARTICLES.replace(' ', '|')})[ -]|\p{{Lu}}\. ){{0,3}}"
_NEXT_NAME_PART = f"(?: {_NAME_CONNECTORS}{_NAME_PART})"
_GIVEN_NAME = _regex_alternation(*GIVEN_NAMES["female"], *GIVEN_NAMES["male"])
_GIVEN_AFTER_COMMA = rf", (?=\p{{Lu}}){_GIVEN_NAME}{WORD_END}(?! \p{{Lu}})"

# Fast prefilter: reject most words by their first letter, and the rest if no capital soon follows.
_LOWERCASE_TITLE_INITIALS = "".join(
    sorted({title[0] for title in _ALL_TITLES if title.islower()})
)
_FIRST_LETTER = rf"[\p{{Lu}}{_LOWERCASE_TITLE_INITIALS}]"
_NAME_LOOKAHEAD = rf"(?={_FIRST_LETTER}\S{{0,200}}+ (?:\p{{Ll}}{{2,5}}[ -]){{0,3}}\p{{Lu}}){WORD_START}"
_HAS_TWO_WORDS = f"(?={_TITLE}|{_NAME_PART}(?:{_NEXT_NAME_PART}|{_GIVEN_AFTER_COMMA}))"

# Matches a candidate name such as "Ana de Sá" or "Sá, Ana". Captures any titles, then the name.
NAME_CANDIDATE = (
    f"{_NAME_LOOKAHEAD}{_HAS_TWO_WORDS}((?:{_TITLE})*+)"
    f"({_NAME_CONNECTORS}{WORD}{WORD_END}(?:{_NEXT_NAME_PART}++|{_GIVEN_AFTER_COMMA})?)"
)
# Matches a candidate in context. The first and last groups capture any adjacent cue words.
NAME_IN_CONTEXT = (
    f"{WORD_START}(?:({_regex_alternation(PERSON_CUES, NON_PERSON_CUES)}) )?"
    f"{NAME_CANDIDATE}(?: ({_regex_alternation(SPEECH_VERBS, NON_PERSON_NOUNS)}){WORD_END})?"
)
