"""A weighted grammar that scores clauses for insults and threats based on the context of each word.

The grammar composes five transducers. The first two select one candidate insult or threat in the clause; the others
increase its weight if it targets someone, and reduce it if it is negated or appears in reported speech. A clause's
weight is the sum over all candidates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import reduce
from typing import NamedTuple

import ahocorasick

from lanetide.llm.transducers import Arc, Transducer

WORD = "word"
INSULT = "insult"
AMBIGUOUS = "ambiguous"
INTENT = "intent"
HARM = "harm"
SUBJECT, OBJECT = TARGETS = "subject", "object"
SPEAKER = "speaker"
LINK = "link"
NEGATION = "negation"
REPORT = "report"
QUOTE = "quote"
COMMA = "comma"
CONTRAST = "contrast"
ABUSE, THREAT = ATTACKS = "abuse", "threat"

# English words by token class. Other insults, in any language, are learned from labels. An ambiguous word counts as
# an insult only when applied to a person: it follows a subject with only linking words, negations or insults between.
ENGLISH_LEXICON = {
    INSULT: "asshole bastard bitch cretin dumbass idiot idiotic imbecile loser lowlife moron moronic pathetic scumbag "
    "stupid",
    AMBIGUOUS: "clown creep degenerate disgrace disgusting dumb filth fool freak garbage jerk parasite pig rat scum "
    "trash vermin worthless",
    INTENT: "deserve deserves going gonna hope ll must shall should wanna want will",
    HARM: "beat burn choke destroy hurt kill lynch murder punch shoot slaughter stab strangle torture",
    SUBJECT: "he she they you",
    OBJECT: "her him them your yours yourself yourselves",
    SPEAKER: "i we",
    LINK: "a absolute all an are being big bunch complete dirty filthy is just like little look of piece re real "
    "really s so such total utter was were",
    NEGATION: "cannot hardly neither never no nobody nor not",
    REPORT: "alleged call called calling calls claimed claims quoted reported said says shouted told wrote yelled",
    CONTRAST: "although but however yet",
    QUOTE: '" “ ” „ « »',
    COMMA: ",",
}
TOKEN_PATTERN = re.compile(r"""\w+n['’]t\b|\w+|[,"“”„«»]""")
CLAUSE_PATTERN = re.compile(r"[^.!?;\n]+")
# Suffix marking a stem that must match a whole word.
WORD_END = " "

# Number of words for which an intent, target or negation cue stays in scope.
CUE_SCOPE_WORDS = 4
LITERAL_USE_WEIGHT = 0.02
UNINTENDED_HARM_WEIGHT = 0.4
TARGETED_WEIGHTS = {ABUSE: 2.0, THREAT: 4.0}
UNTARGETED_WEIGHTS = {ABUSE: 1.0, THREAT: 0.02}
NEGATION_WEIGHT = 0.02
REPORTED_SPEECH_WEIGHT = 0.05


def _update_cue_scope(left: int, symbol: str, *cues: str) -> int:
    """Return the number of words left in a cue's scope after reading `symbol`."""
    return (
        CUE_SCOPE_WORDS
        if symbol in cues
        else 0 if symbol == CONTRAST else max(left - 1, 0)
    )


def _insult_arcs(state: tuple[bool, bool], symbol: str) -> Iterator[Arc]:
    has_attack, is_personal = state
    stays_personal = symbol == SUBJECT or (
        is_personal and symbol in (LINK, NEGATION, INSULT, AMBIGUOUS)
    )
    yield Arc(
        WORD if symbol in (INSULT, AMBIGUOUS) else symbol, (has_attack, stays_personal)
    )
    if symbol in (INSULT, AMBIGUOUS) and not has_attack:
        yield Arc(
            ABUSE,
            (True, False),
            1.0 if symbol == INSULT or is_personal else LITERAL_USE_WEIGHT,
        )


def _threat_arcs(state: tuple[bool, int], symbol: str) -> Iterator[Arc]:
    has_attack, intent_scope = state
    if symbol != ABUSE:
        yield Arc(
            WORD if symbol == HARM else symbol,
            (has_attack, _update_cue_scope(intent_scope, symbol, INTENT)),
        )
    elif not has_attack:
        yield Arc(ABUSE, (True, 0))
    if symbol == HARM and not has_attack:
        yield Arc(THREAT, (True, 0), 1.0 if intent_scope else UNINTENDED_HARM_WEIGHT)


def _target(state: tuple[str | None, int], symbol: str) -> Iterator[Arc]:
    """Yield arcs that upweight targeted attacks.

    The state holds the attack awaiting a target, if any, and the remaining scope of that attack or the last target.
    """
    pending, left = state
    if symbol == ABUSE and left:
        yield Arc(symbol, (None, 0), TARGETED_WEIGHTS[ABUSE])
    elif symbol in ATTACKS:
        yield Arc(symbol, (symbol, CUE_SCOPE_WORDS))
    elif pending and symbol in TARGETS and left:
        yield Arc(symbol, (None, 0), TARGETED_WEIGHTS[pending])
    else:
        yield Arc(
            symbol,
            (
                pending,
                (
                    max(left - 1, 0)
                    if pending
                    else _update_cue_scope(left, symbol, *TARGETS)
                ),
            ),
        )


def _negation_arcs(left: int, symbol: str) -> Iterator[Arc]:
    next_state = 0 if symbol == COMMA else _update_cue_scope(left, symbol, NEGATION)
    yield Arc(
        symbol, next_state, NEGATION_WEIGHT if left and symbol in ATTACKS else 1.0
    )


def _reported_speech_arcs(state: tuple[bool, bool, int], symbol: str) -> Iterator[Arc]:
    """Yield arcs that downweight quoted or reported attacks.

    First-person reports count as the speaker's own words. `speaker_scope` is the number of remaining words in which
    a reporting verb is attributed to the speaker.
    """
    is_reported, is_quoted, speaker_scope = state
    next_state = (
        (symbol == REPORT and not speaker_scope)
        or (is_reported and symbol != CONTRAST),
        is_quoted != (symbol == QUOTE),
        (
            2
            if symbol == SPEAKER
            else 0 if symbol in (*TARGETS, NEGATION) else max(speaker_scope - 1, 0)
        ),
    )
    yield Arc(
        symbol,
        next_state,
        (
            REPORTED_SPEECH_WEIGHT
            if (is_reported or is_quoted) and symbol in ATTACKS
            else 1.0
        ),
    )


TRANSDUCERS = (
    Transducer((False, False), _insult_arcs),
    Transducer((False, 0), _threat_arcs, final=lambda state: float(state[0])),
    Transducer(
        (None, 0), _target, final=lambda state: UNTARGETED_WEIGHTS.get(state[0], 1.0)
    ),
    Transducer(0, _negation_arcs),
    Transducer((False, False, 0), _reported_speech_arcs),
)
GRAMMAR = reduce(Transducer.compose, TRANSDUCERS)


class Clause(NamedTuple):
    """A clause's span, as code point offsets, and its weight."""

    start: int
    end: int
    weight: float


class ClauseMatcher:
    """Scores clauses using the English lexicon and `stems`, which maps extra word prefixes to insult probabilities."""

    def __init__(self, stems: Mapping[str, float]) -> None:
        self._stems = stems
        self._longest_first = sorted(set(map(len, stems)), reverse=True)
        self._classes = {
            word: symbol
            for symbol, words in ENGLISH_LEXICON.items()
            for word in words.split()
        }
        self._classes |= {
            f"{word}s": symbol
            for symbol in (INSULT, AMBIGUOUS)
            for word in ENGLISH_LEXICON[symbol].split()
        }
        self._triggers = ahocorasick.Automaton()
        for trigger in (
            *ENGLISH_LEXICON[INSULT].split(),
            *ENGLISH_LEXICON[AMBIGUOUS].split(),
            *ENGLISH_LEXICON[HARM].split(),
            *stems,
        ):
            self._triggers.add_word(trigger.removesuffix(WORD_END), trigger)
        self._triggers.make_automaton()

    def clauses(self, text: str) -> list[Clause]:
        """Return the clauses that contain an attack. Clauses without a trigger word are not parsed."""
        if not self._may_attack(text):
            return []
        candidates = (
            clause
            for clause in CLAUSE_PATTERN.finditer(text)
            if self._may_attack(clause[0])
        )
        scored_clauses = (
            Clause(*match.span(), self._weigh(match[0])) for match in candidates
        )
        return [clause for clause in scored_clauses if clause.weight > 0]

    def _may_attack(self, text: str) -> bool:
        return any(self._triggers.iter(text.lower()))

    def _weigh(self, clause: str) -> float:
        return GRAMMAR.weigh(
            self._readings(token[0]) for token in TOKEN_PATTERN.finditer(clause.lower())
        )

    def _readings(self, token: str) -> Mapping[str, float]:
        symbol = self._classes.get(
            token, NEGATION if token.endswith(("n't", "n’t")) else WORD
        )
        if symbol in (WORD, AMBIGUOUS):
            for length in self._longest_first:
                if probability := self._stems.get((token + WORD_END)[:length]):
                    return {INSULT: probability, symbol: 1 - probability}
        return {symbol: 1.0}
