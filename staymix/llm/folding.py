"""Text normalization for matching words obfuscated with homoglyphs, leetspeak, accents or invisible characters."""

import re
import unicodedata

# Map Cyrillic and Greek homoglyphs to the Latin letters they resemble.
_HOMOGLYPHS = str.maketrans(
    "АаВвСсЕеНнһІіЈјКкМмОоРрЅѕТтХхУуԁԛԝΑαΒβΕεΖΗΙιΚκΜΝνΟοΡρΤτΥυΧχı",
    "aabbcceehhhiijjkkmmooppssttxxyydqwaabbeezhiikkmnvooppttyuxxi",
)
# Map leetspeak digits and symbols to letters. "1" can mean "i" or "l", so "l" is also mapped to "i".
_LEET_SUBSTITUTIONS = str.maketrans(
    "01345789$l",
    "oieastbgsi",
)
# The combining diacritical marks of the Latin, Greek and Cyrillic scripts.
_COMBINING_MARKS = range(0x300, 0x370)
# "@" and "!" count as letters only inside a word. Runs of three or more "$" are decorative and become a space.
_CONTEXTUAL_SUBSTITUTIONS = (
    (re.compile(r"@(?<=\w@)(?=\w)"), "a"),
    (re.compile(r"!(?<=\w!)(?=[a-z0-9])"), "i"),
    (re.compile(r"\$\$\$+"), " "),
)


class TextNormalizer(dict):
    """Normalizes text, caching the translation of each code point."""

    def fold(self, text: str) -> str:
        """Deobfuscate and case-fold text, strip accents and invisible marks, and replace other symbols with spaces."""
        for pattern, replacement in _CONTEXTUAL_SUBSTITUTIONS:
            text = pattern.sub(replacement, text)
        return text.translate(self)

    def __missing__(self, code_point: int) -> str:
        folded = (
            unicodedata.normalize("NFKD", chr(code_point))
            .translate(_HOMOGLYPHS)
            .casefold()
            .translate(_LEET_SUBSTITUTIONS)
        )
        self[code_point] = "".join(map(_normalize_character, folded))
        return self[code_point]


def _normalize_character(character: str) -> str:
    category = unicodedata.category(character)
    if category == "Cf" or ord(character) in _COMBINING_MARKS:
        return ""
    return character if category[0] in "LMN" else " "
