"""Double Metaphone phonetic encoding of name keys (Philips, "The Double Metaphone search algorithm", 2000).

The rule table is compiled into one regular expression, so all rules are applied to a key in a single
``regexp_replace``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeloom.functions.values import ColumnOrName, to_column, let

CODE_LENGTH = 4

# Each key is followed by a space and a copy of itself, so rules can inspect the whole key with a lookahead.
_CONTEXTS = {
    "V": "[aeiouy]",
    "END": "(?= )",
    "SLAVIC": "(?=[^ ]* [^ ]*(?:w|k|cz))",
    "NOT_SLAVIC": "(?![^ ]* [^ ]*(?:w|k|cz))",
    "KEY": "[^ ]* ",
}

# (pattern, primary code, alternate code). The first matching rule applies. X encodes "sh" and 0 encodes "th".
RULES = (
    ("^(?:[gkp](?=n)|w(?=r)|p(?=s))", "", ""),
    ("^{V}", "A", "A"),
    ("bb?", "P", "P"),
    ("ch(?=ia)|(?<=[^aeiouy]a)ch(?![ie])|(?<=[bm]a)ch(?=er)", "K", "K"),
    ("^ca(?=esar)", "S", "S"),
    ("(?<=.)ch(?=ae)", "K", "X"),
    (
        "^ch(?=arac|aris|or(?!e)|ym|em)|ch(?={KEY}sch|[ts])|(?<=or)ch(?=es|id)|(?<=ar)ch(?=it)",
        "K",
        "K",
    ),
    ("(?<![^aoue])ch(?=[lrnmbhfvw ])|ch(?={KEY}mc)", "K", "K"),
    ("^ch", "X", "X"),
    ("ch", "X", "K"),
    ("(?<!wi)cz", "S", "X"),
    ("cci(?=a)", "X", "X"),
    ("(?<=^a)cc(?:[ie]|h(?!u))|(?<=u)cce(?=[es])", "KS", "KS"),
    ("(?<!^m)cc(?:[ie]|h(?!u))", "X", "X"),
    ("ci(?=[oea])", "S", "X"),
    ("c[iey]", "S", "S"),
    ("c(?:[kgq]|c(?![ei]))?", "K", "K"),
    ("dg[iey]", "J", "J"),
    ("dg", "TK", "TK"),
    ("d[td]?", "T", "T"),
    ("ff?|vv?|ph", "F", "F"),
    ("^gh(?=i)", "J", "J"),
    ("(?<!{V})gh", "K", "K"),
    ("(?<=[bhd].|[bhd]..|[bh]...|i)gh", "", ""),
    ("(?<=[cglrt].u)gh", "F", "F"),
    ("gh", "K", "K"),
    ("(?<=^{V})gn{NOT_SLAVIC}", "KN", "N"),
    ("gn(?!ey){NOT_SLAVIC}", "N", "KN"),
    ("gn", "KN", "KN"),
    ("gl(?=i){NOT_SLAVIC}", "KL", "L"),
    ("^g(?:y|e(?=[spblyir])|i(?=[blne]))", "K", "J"),
    ("(?<![ei])(?:ge(?=r)|(?<![ro])gy)(?!{KEY}[drm]anger)", "K", "J"),
    ("(?:g[eiy]|(?<=[ao])gg(?=i))(?={KEY}sch)|ge(?=t)", "K", "K"),
    ("gi(?=er)", "J", "J"),
    ("g[eiy]|(?<=[ao])gg(?=i)", "J", "K"),
    ("gg?|kk?|qq?", "K", "K"),
    ("(?<![^aeiouy])h{V}", "H", "H"),
    ("^j(?=ose )", "H", "H"),
    ("j(?=ose)", "J", "H"),
    ("^jj?", "J", "A"),
    ("(?<={V})j(?=[ao]){NOT_SLAVIC}", "J", "H"),
    ("j{END}", "J", ""),
    ("j(?=[ltksnmbz])|(?<=[skl])jj?", "", ""),
    ("jj?|zh", "J", "J"),
    ("(?<=i)ll(?=[oa] )|(?<=a)ll(?=e |e{KEY}[^ ]*[ao]s? )", "L", ""),
    ("ll?", "L", "L"),
    ("(?<=u)mb(?= |er)|mm?", "M", "M"),
    ("nn?", "N", "N"),
    ("p[pb]?", "P", "P"),
    ("(?<=ie)(?<!m[ea]ie)r{END}{NOT_SLAVIC}", "", "R"),
    ("rr?|wr", "R", "R"),
    ("(?<=[iy])s(?=l)", "", ""),
    ("^s(?=ugar)", "X", "S"),
    ("sh(?=eim|oek|ol[mz])|si[oa]{SLAVIC}|sc[iey]", "S", "S"),
    ("si[oa]|sz|^s(?=[mnlw])", "S", "X"),
    ("sch(?=e[rn])", "X", "SK"),
    ("sch(?=oo|uy|e[dm])", "SK", "SK"),
    ("^sch(?![aeiouyw])", "X", "S"),
    ("sc?h|tio(?=n)|tia|tch", "X", "X"),
    ("sc[^ ]?", "SK", "SK"),
    ("(?<=[ao]i)s{END}", "", "S"),
    ("ss?|^x", "S", "S"),
    ("(?:th|tt(?=h))(?=[oa]m|{KEY}sch)", "T", "T"),
    ("th|tt(?=h)", "0", "T"),
    ("t[td]?", "T", "T"),
    ("^w(?={V})", "A", "F"),
    ("^w(?=h)", "A", "A"),
    ("(?<={V})w{END}|(?<=[eo])w(?=sk[iy])|w(?={KEY}sch)", "", "F"),
    ("wi[ct]z", "TS", "FX"),
    ("(?<=[ao]u)x{END}", "", ""),
    ("x[cx]?", "KS", "KS"),
    ("zz(?=[oia])|(?<=[^t])zz?{SLAVIC}", "S", "TS"),
    ("zz?", "S", "S"),
)


def _encode_phonemes(key: Column) -> Column:
    """Encode a key as a sequence of ``<primary/alternate>`` phoneme tokens.

    The replacement string cannot depend on which rule matched, so all tokens are appended after the key and each
    rule captures its own with a lookahead. That suffix, non-initial vowels and unmatched characters are dropped.
    """
    phonemes = [f"<{primary}/{alternate}>" for _, primary, alternate in RULES]
    patterns = [
        f"(?:{rule[0].format(**_CONTEXTS)})(?=.*({phoneme}))"
        for rule, phoneme in zip(RULES, phonemes)
    ]
    text = F.concat(key, F.lit(" "), key, F.lit(" " + "".join(dict.fromkeys(phonemes))))
    replacement = "".join(f"${group}" for group in range(1, len(patterns) + 1))
    return F.regexp_replace(
        text, f"(?s) .*|(?<=.)[aeiouy]+|{'|'.join(patterns)}|.", replacement
    )


def double_metaphone(key: ColumnOrName) -> Column:
    """Return the ``primary`` and ``alternate`` codes of a full name key. Both are empty if it has no Latin letters."""

    def extract_code(phonemes: Column, strip_pattern: str) -> Column:
        return F.substring(
            F.regexp_replace(phonemes, strip_pattern, ""), 1, CODE_LENGTH
        )

    return let(
        _encode_phonemes(to_column(key)),
        lambda phonemes: F.struct(
            extract_code(phonemes, r"<|/\w*>").alias("primary"),
            extract_code(phonemes, r"<\w*/|>").alias("alternate"),
        ),
    )
