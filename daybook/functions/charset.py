"""Character encoding of a file decided from its bytes alone.

Order of decision: a byte-order mark (EF BB BF is UTF-8, FF FE is UTF-16LE,
FE FF is UTF-16BE; the mark is removed), else UTF-8 when the bytes are valid
UTF-8, else ISO-8859-1, which decodes any byte sequence. An empty file is
UTF-8. The file name plays no part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF8 = "UTF-8"
UTF16LE = "UTF-16LE"
UTF16BE = "UTF-16BE"
LATIN1 = "ISO-8859-1"


def _head(content: Column, n: int) -> str:
    return F.hex(F.substring(content, 1, n))


def utf8_mark(content: Column) -> Column:
    return _head(content, 3) == F.lit("EFBBBF")


def utf16le_mark(content: Column) -> Column:
    return ~utf8_mark(content) & (_head(content, 2) == F.lit("FFFE"))


def utf16be_mark(content: Column) -> Column:
    return ~utf8_mark(content) & (_head(content, 2) == F.lit("FEFF"))


def has_mark(content: Column) -> Column:
    return utf8_mark(content) | utf16le_mark(content) | utf16be_mark(content)


def valid_utf8(content: Column) -> Column:
    """The bytes after a UTF-8 mark (or all bytes) are valid UTF-8; FALSE under a UTF-16 mark."""
    after = F.when(utf8_mark(content), F.substr(content, F.lit(4))).otherwise(content)
    return F.when(utf16le_mark(content) | utf16be_mark(content), F.lit(False)).otherwise(
        F.is_valid_utf8(after.cast("string"))
    )


def charset(content: Column) -> Column:
    return (
        F.when(utf8_mark(content), F.lit(UTF8))
        .when(utf16le_mark(content), F.lit(UTF16LE))
        .when(utf16be_mark(content), F.lit(UTF16BE))
        .when(valid_utf8(content), F.lit(UTF8))
        .otherwise(F.lit(LATIN1))
    )


# One well-formed UTF-16 code unit, or a surrogate pair, as upper-case hex of
# its bytes: little-endian puts the high byte second, big-endian first.
UTF16LE_UNIT = r"[0-9A-F]{2}(?:[0-9A-C][0-9A-F]|D[0-7]|[EF][0-9A-F])|[0-9A-F]{2}D[89AB][0-9A-F]{2}D[C-F]"
UTF16BE_UNIT = r"(?:[0-9A-C][0-9A-F]|D[0-7]|[EF][0-9A-F])[0-9A-F]{2}|D[89AB][0-9A-F]{2}D[C-F][0-9A-F]{2}"


def _body(content: Column) -> Column:
    return (
        F.when(utf8_mark(content), F.substr(content, F.lit(4)))
        .when(utf16le_mark(content) | utf16be_mark(content), F.substr(content, F.lit(3)))
        .otherwise(content)
    )


def _well_formed_utf16(body: Column, unit: str) -> Column:
    # Removing every match leaves nothing only when the matches tile the hex
    # text from its start: an odd byte or a lone surrogate is left over.
    return F.regexp_replace(F.hex(body), unit, "") == F.lit("")


def decodable(content: Column, chosen: Column) -> Column:
    """TRUE when the bytes after the mark are well formed in ``chosen``.

    A file that is not (UTF-16 with an odd byte or a lone surrogate, or a
    UTF-8 mark before invalid bytes) cannot be read and must not stop the
    other files from being read.
    """
    body = _body(content)
    return (
        F.when(chosen == UTF8, F.is_valid_utf8(body.cast("string")))
        .when(chosen == UTF16LE, _well_formed_utf16(body, UTF16LE_UNIT))
        .when(chosen == UTF16BE, _well_formed_utf16(body, UTF16BE_UNIT))
        .otherwise(F.lit(True))
    )


def decoded_text(content: Column, chosen: Column) -> Column:
    """The file's text: the mark removed and the rest decoded with ``chosen``.

    Only call on decodable content (see ``decodable``); decoding malformed
    bytes raises.
    """
    body = _body(content)
    return (
        F.when(chosen == UTF16LE, F.decode(body, UTF16LE))
        .when(chosen == UTF16BE, F.decode(body, UTF16BE))
        .when(chosen == UTF8, F.decode(body, UTF8))
        .otherwise(F.decode(body, LATIN1))
    )
