"""Detect credentials in text, matching all rules in a single pass of one automaton over the bytes.

The pass runs backwards, so it marks every offset where a rule's match starts. A rule's own automaton
then scans forwards to the end of the match, but only from those few candidate offsets.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillscope.llm.arrays import flatten_bytes
from tillscope.llm.automata import RESET_BYTE, compile_patterns
from tillscope.llm.corpus import map_texts, cache_per_worker


@dataclass(frozen=True)
class Rule:
    """A detection rule that greedily matches the prefix pattern `lead` followed by the pattern `secret`.

    Matches are leftmost and non-overlapping. Those whose secret is shorter than `min_length` are
    then dropped. With `starts_token`, a match cannot start right after an ASCII letter or digit.
    """

    kind: str
    secret: str
    min_length: int = 1
    lead: str = ""
    starts_token: bool = False


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        6,
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of other common credentials.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\r\n ]+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule(
        "jwt",
        r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+",
        30,
        starts_token=True,
    ),
    Rule("bearer", r"[A-Za-z0-9._~+/-]+=*", 32, lead=r"Bearer +", starts_token=True),
    Rule(
        "url_password", r"[A-Za-z0-9._~%!$&*+=-]+@", 4, lead=r"://[A-Za-z0-9._~%+-]*:"
    ),
    Rule(
        "github",
        r"[A-Za-z0-9_]+",
        36,
        lead=r"gh[pousr]_|github_pat_",
        starts_token=True,
    ),
    Rule("slack", r"[A-Za-z0-9-]+", 20, lead=r"xox[abprs]-", starts_token=True),
    Rule("stripe", r"[A-Za-z0-9]+", 24, lead=r"[rs]k_(live|test)_", starts_token=True),
    Rule("google", r"[A-Za-z0-9_-]+", 35, lead=r"AIza", starts_token=True),
)

RULES = BASE_RULES + FORMAT_RULES


class Scanner:
    """Scans texts for secrets using automata compiled from a list of rules."""

    def __init__(self, rules: Sequence[Rule] = RULES) -> None:
        self.rules = list(rules)
        patterns = [f"(?:{rule.lead})(?:{rule.secret})" for rule in rules]
        self.beginnings = compile_patterns(patterns, search=True, backwards=True)
        self.leads = [compile_patterns([rule.lead]) for rule in rules]
        self.secrets = [compile_patterns([rule.secret]) for rule in rules]
        if any(list(automaton.match_ends(b"", 0)) for automaton in self.secrets):
            raise ValueError("A secret must not match the empty text")

    def scan(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's findings, sorted by start and then by rule, with offsets in code points."""
        data, offsets = flatten_bytes(texts)
        data = np.insert(data, offsets[1:], RESET_BYTE)
        offsets = offsets + np.arange(len(offsets))
        starts, rule_indices, *secret_bounds = (
            np.array(sorted(self._matches(data)), np.int64).reshape(-1, 4).T
        )

        continuations = np.flatnonzero(data & 0xC0 == 0x80)
        text_starts = offsets[np.searchsorted(offsets, starts, "right") - 1]
        text_starts, *positions = (
            pos - np.searchsorted(continuations, pos)
            for pos in (text_starts, starts, *secret_bounds)
        )
        kinds = pa.array([rule.kind for rule in self.rules], pa.string()).take(
            rule_indices
        )
        findings = pa.StructArray.from_arrays(
            [kinds, *(positions - text_starts)],
            ["kind", "start", "secret_start", "end"],
        )
        return pa.ListArray.from_arrays(np.searchsorted(starts, offsets), findings)

    def _matches(self, data: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        states = self.beginnings.states_after(data[::-1])[::-1]
        candidate_starts = np.flatnonzero((self.beginnings.accepts > 0)[states])
        rule_masks = self.beginnings.accepts[states[candidate_starts]]
        text = data.tobytes()
        for rule_idx, rule in enumerate(self.rules):
            end = 0
            for start in candidate_starts[rule_masks >> rule_idx & 1 > 0].tolist():
                if (
                    start < end
                    or rule.starts_token
                    and text[max(start - 1, 0) : start].isalnum()
                ):
                    continue
                end, secret_start = max(
                    (secret_end, prefix_end)
                    for prefix_end in self.leads[rule_idx].match_ends(text, start)
                    for secret_end in self.secrets[rule_idx].match_ends(
                        text, prefix_end
                    )
                )
                if end - secret_start >= rule.min_length:
                    yield start, rule_idx, secret_start, end


def find_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns and `findings`, an array of (`kind`, `start`, `secret_start`, `end`) structs.

    A finding spans the whole match, and the secret itself starts after the prefix. Offsets are zero-based
    code point indices, with an exclusive end. Findings from different rules may overlap; those with the
    same start are listed in rule order. A null or empty text has no findings.
    """
    scanner = Scanner(rules)
    get_scanner = cache_per_worker(documents.sparkSession, lambda: scanner)
    schema = "findings array<struct<kind: string, start: long, secret_start: long, end: long>>"
    return map_texts(documents, lambda texts: [get_scanner().scan(texts)], schema, keep)
