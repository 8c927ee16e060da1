"""Pattern grammar for abusive clauses, implemented as a cascade of five weighted transducers.

The first two tag insults and threats, the third links them to the person addressed, and the last
two down-weight attacks that are negated or in reported speech. Weights are in log space: a clause
with a single unmodified insult scores 1, and each factor below multiplies that score. ``END``
terminates a clause and resets every transducer.
"""

from __future__ import annotations

from functools import cache, reduce
from math import log

from fleetmart.llm.transducers import Arc, Transducer

# Input symbols for words and punctuation, followed by the extra symbols the transducers emit.
WORD, INSULT, VIOLENCE, INTENT, TARGET, NEGATION, REPORT, QUOTE, PAUSE, END = range(10)
THREAT, ATTACK, DISARMED = range(10, 13)

# English lexicon for each token class. Additional insults, in any language, are learned from labels.
ENGLISH = {
    INSULT: (
        "asshole bastard bitch cretin dimwit dumbass halfwit idiot idiots imbecile jerk lowlife "
        "moron morons scum scumbag stupid"
    ).split(),
    VIOLENCE: "choke hurt kill murder punch shoot slap stab strangle torture".split(),
    INTENT: "go going gonna i'd i'll shall should want wanna we'll will".split(),
    TARGET: "u ur ya you you're your yourself yourselves".split(),
    NEGATION: "ain't aren't don't hardly isn't never no nobody not wasn't weren't won't".split(),
    REPORT: "called claimed claims quoted said says shouted told writes wrote yelled".split(),
}

EXTRA_INSULT_WEIGHT = log(1.5)
TARGETED_WEIGHT = log(2)
THREAT_WEIGHT = log(3)
NEGATION_WEIGHT = log(0.03)
REPORTED_SPEECH_WEIGHT = log(0.08)

# Scope, in words, of an intent marker, a target pronoun, a violent verb and a negation.
INTENT_REACH = 3
TARGET_REACH = 4
VERB_REACH = 2
NEGATION_REACH = 4


@cache
def clause_grammar() -> Transducer:
    """Compose the five transducers into one that processes a clause in a single pass."""
    alphabet_size = DISARMED + 1
    cascade = [
        Transducer.of(_insult_transition, 0, END + 1),
        Transducer.of(_threat_transition, 1, alphabet_size),
        Transducer.of(_target, (0, 0, False), alphabet_size),
        Transducer.of(_negation_transition, (0, WORD), alphabet_size),
        Transducer.of(_reported_speech_transition, (WORD, WORD), alphabet_size),
    ]
    return reduce(Transducer.then, cascade)


def _insult_transition(seen: int, symbol: int) -> Arc:
    """Tag insults as attacks, adding weight for the second and third in a clause."""
    if symbol == INSULT:
        return min(seen + 1, 3), ATTACK, EXTRA_INSULT_WEIGHT if seen in (1, 2) else 0
    return 0 if symbol == END else seen, symbol, 0


def _threat_transition(reach: int, symbol: int) -> Arc:
    """Tag a violent verb as a threat if it follows an intent marker or is a leading imperative."""
    if symbol in (END, QUOTE):
        return 1, symbol, 0
    if symbol == VIOLENCE:
        return 0, THREAT if reach else WORD, 0
    return INTENT_REACH if symbol == INTENT else max(reach - 1, 0), symbol, 0


def _target(state: tuple[int, int, bool], symbol: int) -> Arc:
    """Up-weight insults that closely follow a target, and count only threats that have a target."""
    target_scope, threat_scope, is_targeted = state
    if symbol == END:
        return (0, 0, False), END, 0
    if symbol == THREAT:
        return (0, VERB_REACH, is_targeted), WORD, 0
    if symbol == TARGET and threat_scope:
        return (0, 0, True), ATTACK, 0 if is_targeted else THREAT_WEIGHT
    if symbol == ATTACK and target_scope:
        return (0, 0, True), ATTACK, TARGETED_WEIGHT
    target_scope = (
        TARGET_REACH
        if symbol == TARGET and not is_targeted
        else max(target_scope - 1, 0)
    )
    return (target_scope, max(threat_scope - 1, 0), is_targeted), symbol, 0


def _negation_transition(state: tuple[int, int], symbol: int) -> Arc:
    """Neutralize attacks in a negation's scope, which ends early at a comma or a second negation."""
    negation_scope, max_severity = state
    if symbol == END:
        return (0, WORD), END, NEGATION_WEIGHT if max_severity == DISARMED else 0
    if symbol == NEGATION:
        return (0 if negation_scope else NEGATION_REACH, max_severity), symbol, 0
    symbol, max_severity = _neutralize_attack(symbol, negation_scope > 0, max_severity)
    return (
        (0 if symbol == PAUSE else max(negation_scope - 1, 0), max_severity),
        symbol,
        0,
    )


def _reported_speech_transition(state: tuple[int, int], symbol: int) -> Arc:
    """Neutralize attacks in quotes or after a reporting verb, as they are not the author's own."""
    speech_mode, max_severity = state
    if symbol == END:
        return (
            (WORD, WORD),
            END,
            REPORTED_SPEECH_WEIGHT if max_severity == DISARMED else 0,
        )
    if symbol == QUOTE:
        speech_mode = WORD if speech_mode == QUOTE else QUOTE
    elif symbol == REPORT and speech_mode == WORD:
        speech_mode = REPORT
    elif symbol == PAUSE and speech_mode == REPORT:
        speech_mode = WORD
    symbol, max_severity = _neutralize_attack(symbol, speech_mode != WORD, max_severity)
    return (speech_mode, max_severity), symbol, 0


def _neutralize_attack(
    symbol: int, in_scope: bool, max_severity: int
) -> tuple[int, int]:
    """Return the output symbol and the clause's highest severity so far: WORD, DISARMED or ATTACK."""
    if symbol != ATTACK:
        return symbol, max_severity
    if not in_scope:
        return ATTACK, ATTACK
    return DISARMED, ATTACK if max_severity == ATTACK else DISARMED
