"""A weighted finite-state grammar for detecting abusive clauses.

Five small transducers process a stream of token classes, one each for reported speech, negation,
threats, targets and insults. Each feeds its partly rewritten output to the next, and weights are
multiplied along the cascade. Their composition is precomputed as a transition table that scans a
text in a single pass. A line break resets the state, so lines can be processed independently.
"""

import re
from collections.abc import Callable, Hashable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

# Input token classes, followed by two symbols that only transducers emit.
(
    WORD,
    INSULT,
    HARM,
    INTENT,
    TARGET,
    SELF,
    NEGATION,
    REPORT,
    QUOTE,
    PAUSE,
    STOP,
    BREAK,
) = range(12)
THREAT, AIM = 12, 13

# Function words and punctuation for each class, in English, German, French and Spanish.
_TOKENS_BY_CLASS = {
    HARM: "kill hurt murder stab shoot strangle beat punch destroy "
    "töten tuer frapper matar golpear",
    INTENT: "will i'll we'll shall gonna going werde werden vais allons voy vamos",
    TARGET: "you you're your ur u y'all du dich dir euch tu toi te vous tú ti eres usted",
    SELF: "yourself yourselves urself",
    NEGATION: "not no never nobody hardly aren't isn't wasn't weren't ain't don't doesn't didn't "
    "won't wouldn't can't cannot nicht kein keine nie pas jamais nunca",
    REPORT: "said says wrote writes called calls claimed claims quoted shouted according "
    "sagte schrieb nannte disait écrit dijo escribió llamó",
    QUOTE: '" “ ” „ « »',
    PAUSE: ", ; : but aber sondern mais pero sino",
    STOP: ". ! ?",
}
TOKEN_CLASSES = {
    token: token_class
    for token_class, tokens in _TOKENS_BY_CLASS.items()
    for token in tokens.split()
}
TOKEN_CLASSES["\n"] = BREAK

REPORTED_WEIGHT = 0.2
NEGATED_WEIGHT = 0.1
TARGETED_WEIGHT = 2.0
# Number of ordinary words that the scope of a negation or stated intent can span.
_SCOPE_WORDS = 2

_TOKEN_PATTERN = re.compile(r"""[^\W_]+(?:'[^\W_]+)?|[.!?,;:"“”„«»\n]""")
_CLAUSE_ENDS = (PAUSE, STOP, BREAK)


class Transducer(NamedTuple):
    """A deterministic transducer. ``step(state, symbol)`` returns (next state, output, weight)."""

    start: Hashable
    step: Callable[[Hashable, int], tuple[Hashable, int, float]]


class Clause(NamedTuple):
    """The token span ``start:end`` and its (insult, weight) matches. ``None`` denotes a threat."""

    start: int
    end: int
    matches: list[tuple[str | None, float]]


def normalize(text: str) -> str:
    """Lowercase the text and replace curly apostrophes with ASCII ones."""
    return text.lower().replace("’", "'")


def tokenize(text: str) -> list[str]:
    """Split text into lowercase words, punctuation used by the grammar, and line breaks."""
    return _TOKEN_PATTERN.findall(normalize(text))


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds ``first``'s output to ``second`` and multiplies their weights."""

    def step(states: tuple, symbol: int) -> tuple[tuple, int, float]:
        first_state, first_output, first_weight = first.step(states[0], symbol)
        second_state, output, second_weight = second.step(states[1], first_output)
        return (first_state, second_state), output, first_weight * second_weight

    return Transducer((first.start, second.start), step)


def build_transition_table(
    transducer: Transducer,
) -> list[list[tuple[int, int, float]]]:
    """Return the arcs of all reachable states, indexed by state and input class. State 0 is initial."""
    states, table = [transducer.start], []
    for state in states:
        arcs = [transducer.step(state, symbol) for symbol in range(BREAK + 1)]
        states.extend(
            dict.fromkeys(
                next_state for next_state, _, _ in arcs if next_state not in states
            )
        )
        table.append(
            [
                (states.index(next_state), output, weight)
                for next_state, output, weight in arcs
            ]
        )
    return table


def _reported_speech_step(state: str, symbol: int) -> tuple[str, int, float]:
    """Downweight quoted text and the rest of a sentence after a reporting verb."""
    if symbol == QUOTE:
        state = "direct" if state == "quoted" else "quoted"
    elif symbol == BREAK or (symbol, state) == (STOP, "reported"):
        state = "direct"
    elif (symbol, state) == (REPORT, "direct"):
        state = "reported"
    return state, symbol, 1.0 if state == "direct" else REPORTED_WEIGHT


def _negation_step(reach: int, symbol: int) -> tuple[int, int, float]:
    """Downweight tokens that closely follow a negation in the same clause."""
    reach = _SCOPE_WORDS + 1 if symbol == NEGATION else _decrement_scope(reach, symbol)
    return reach, symbol, NEGATED_WEIGHT if reach else 1.0


def _threat_step(
    state: tuple[int, int], symbol: int
) -> tuple[tuple[int, int], int, float]:
    """Emit ``THREAT`` for an intent followed by a harm verb and a target, or a call to self-harm."""
    reach, pending = state
    is_stated_threat = reach and {pending, symbol} == {HARM, TARGET}
    if is_stated_threat or (pending, symbol) == (HARM, SELF):
        return (0, WORD), THREAT, 1.0
    if symbol == INTENT:
        return (_SCOPE_WORDS + 1, WORD), symbol, 1.0
    return (
        (_decrement_scope(reach, symbol), symbol if symbol in (HARM, TARGET) else WORD),
        symbol,
        1.0,
    )


def _target_step(state: str, symbol: int) -> tuple[str, int, float]:
    """Upweight an insult if its clause addresses someone, either before or after the insult."""
    if symbol in _CLAUSE_ENDS:
        return "open", symbol, 1.0
    if symbol == TARGET and state == "insulted":
        return "aimed", AIM, TARGETED_WEIGHT - 1
    if symbol in (TARGET, THREAT):
        return "aimed", symbol, 1.0
    if symbol == INSULT:
        return (
            ("aimed", symbol, TARGETED_WEIGHT)
            if state == "aimed"
            else ("insulted", symbol, 1.0)
        )
    return state, symbol, 1.0


def _insult_step(matched: bool, symbol: int) -> tuple[bool, int, float]:
    """Keep only insults, matches from upstream transducers, and the ends of their clauses."""
    if symbol in (INSULT, AIM, THREAT):
        return True, symbol, 1.0
    if symbol in _CLAUSE_ENDS:
        return False, STOP if matched else WORD, 0.0
    return matched, WORD, 0.0


def _decrement_scope(reach: int, symbol: int) -> int:
    return 0 if symbol in _CLAUSE_ENDS else max(reach - (symbol == WORD), 0)


_CASCADE = [
    Transducer("direct", _reported_speech_step),
    Transducer(0, _negation_step),
    Transducer((0, WORD), _threat_step),
    Transducer("open", _target_step),
    Transducer(False, _insult_step),
]
_TRANSITIONS = build_transition_table(reduce(compose, _CASCADE))


def find_matching_clauses(
    tokens: Sequence[str], classes: Sequence[int]
) -> Iterator[Clause]:
    """Yield the clauses that match the grammar, given a text's tokens and their classes."""
    state, start, matches = 0, 0, []
    for i, symbol in enumerate([*classes, BREAK]):
        state, output, weight = _TRANSITIONS[state][symbol]
        if output == STOP:
            yield Clause(start, i, matches)
            matches = []
        elif output == AIM:
            insult, previous_weight = matches[-1]
            matches.append((insult, previous_weight * weight))
        elif output != WORD:
            matches.append((tokens[i] if output == INSULT else None, weight))
        if symbol in _CLAUSE_ENDS:
            start = i + 1
