"""English Snowball (Porter2) stemmer, implemented from the published specification."""

import re

# Word lists and suffix tables from the published algorithm. An uppercase Y marks a y that acts as a
# consonant.
_IRREGULAR = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
}
_INVARIANT = {"sky", "news", "howe", "atlas", "cosmos", "bias", "andes"}
_INVARIANT_SINGULARS = {
    "inning",
    "outing",
    "canning",
    "herring",
    "earring",
    "proceed",
    "exceed",
    "succeed",
}
_DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")
_COMPOUND_SUFFIXES = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
_DERIVED_SUFFIXES = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}
_RESIDUAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split(),
    "",
)
_REQUIRED_PRECEDING_LETTERS = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}

# Fast path: most words match no suffix rule, which can be detected from their last letters alone.
_SUFFIX_ENDS = {
    suffix[-2:]
    for suffix in _COMPOUND_SUFFIXES | _DERIVED_SUFFIXES | _RESIDUAL_SUFFIXES
}
_LAST_LETTERS = {ending[-1] for ending in _SUFFIX_ENDS} | set("'sdgy")

_CONSONANT_Y = re.compile(r"(^|[aeiouy])y")
_VOWEL = re.compile(r"[aeiouy]")
_BEFORE_R1 = re.compile(r"^(?:gener|commun|arsen)|[aeiouy][^aeiouy]|\Z")
_BEFORE_R2 = re.compile(r"[aeiouy][^aeiouy]|\Z")
_SHORT_SYLLABLE = re.compile(r"[^aeiouy][aeiouy][^aeiouywxY]|[aeiouy][^aeiouy]")


def stem(word: str) -> str:
    """Return the stem of a lowercase word. Only U+0027 counts as an apostrophe."""
    if len(word) < 3 or word in _INVARIANT:
        return word
    if word in _IRREGULAR:
        return _IRREGULAR[word]

    word = word.removeprefix("'")
    if word[-1] not in _LAST_LETTERS:
        return word
    if "y" in word:
        word = _CONSONANT_Y.sub(r"\1Y", word)
    r1 = _BEFORE_R1.search(word).end()
    r2 = _BEFORE_R2.search(word, r1).end()

    word = _strip_plural_suffix(word.removesuffix("'").removesuffix("'s"))
    if word in _INVARIANT_SINGULARS:
        return word
    word = _strip_verb_suffix(word, r1)
    if len(word) > 2 and word[-1] in "yY" and word[-2] not in "aeiouy":
        word = word[:-1] + "i"
    word = _replace_suffix(word, _COMPOUND_SUFFIXES, r1)
    word = _replace_suffix(
        word, _DERIVED_SUFFIXES, r2 if word.endswith("ative") else r1
    )
    word = _replace_suffix(word, _RESIDUAL_SUFFIXES, r2)
    return _strip_final_e_or_l(word, r1, r2).replace("Y", "y")


def _ends_with_short_syllable(word: str) -> bool:
    return _SHORT_SYLLABLE.fullmatch(word[-3:]) is not None


def _strip_plural_suffix(word: str) -> str:
    if word.endswith("sses"):
        return word[:-2]
    if word.endswith(("ied", "ies")):
        return word[:-2] if len(word) > 4 else word[:-1]
    if (
        word.endswith("s")
        and not word.endswith(("us", "ss"))
        and _VOWEL.search(word[:-2])
    ):
        return word[:-1]
    return word


def _strip_verb_suffix(word: str, r1: int) -> str:
    verb = word.removesuffix("ly")
    if verb.endswith("eed"):
        return verb[:-1] if len(verb) - 3 >= r1 else word
    root = verb[:-2] if verb.endswith("ed") else verb.removesuffix("ing")
    if root == verb or not _VOWEL.search(root):
        return word
    if root.endswith(_DOUBLES):
        return root[:-1]
    if root.endswith(("at", "bl", "iz")) or (
        len(root) <= r1 and _ends_with_short_syllable(root)
    ):
        return root + "e"
    return root


def _replace_suffix(word: str, replacements: dict[str, str], region_start: int) -> str:
    """Replace the longest matching suffix if it starts at or after ``region_start``."""
    if word[-2:] not in _SUFFIX_ENDS or len(word) - region_start < 2:
        return word
    for start in range(max(len(word) - 7, 0), len(word) - 1):
        suffix = word[start:]
        if suffix in replacements:
            has_valid_context = (
                suffix not in _REQUIRED_PRECEDING_LETTERS
                or word[start - 1] in _REQUIRED_PRECEDING_LETTERS[suffix]
            )
            return (
                word[:start] + replacements[suffix]
                if start >= region_start and has_valid_context
                else word
            )
    return word


def _strip_final_e_or_l(word: str, r1: int, r2: int) -> str:
    root = word[:-1]
    if word.endswith("e") and (
        len(root) >= r2 or (len(root) >= r1 and not _ends_with_short_syllable(root))
    ):
        return root
    return root if word.endswith("ll") and len(root) >= r2 else word
