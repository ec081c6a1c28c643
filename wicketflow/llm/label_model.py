"""Learning how far to trust rules from their agreement alone, without labels.

The model is that of Dawid and Skene (1979). A document is good or bad, and given which, the rules
vote independently. Each rule has two accuracies, because a rule against one kind of junk is right
about nearly all good documents, but lets most other junk pass.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, tanh, when

GOOD, ABSTAIN, BAD = 1, 0, -1

# What is assumed before seeing any votes, and how many documents that belief is worth.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.99
_PRIOR_ON_BAD = 0.35
_PRIOR_DOCUMENTS = 50


@dataclass(frozen=True)
class LabelModel:
    """The share of good documents, and how often each rule's votes on either kind are right."""

    good_share: float
    accuracy_on_good: Sequence[float]
    accuracy_on_bad: Sequence[float]

    def _evidence(self) -> list[dict[int, float]]:
        """For each rule, what each of its votes adds to the log-odds of being good."""
        return [
            {
                GOOD: math.log(good / (1 - bad)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - good) / bad),
            }
            for good, bad in zip(self.accuracy_on_good, self.accuracy_on_bad)
        ]

    def _prior_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def posteriors(self, patterns: Sequence[Sequence[int]]) -> list[float]:
        """The probability of being good for each pattern of votes."""
        prior = self._prior_odds()
        evidence = self._evidence()
        odds = (sum(map(dict.get, evidence, votes), prior) for votes in patterns)
        return [(1 + math.tanh(value / 2)) / 2 for value in odds]

    def posterior_column(self, votes: Sequence[Column]) -> Column:
        """:meth:`posteriors` as an expression over one column per rule."""
        odds = lit(self._prior_odds())
        for vote, adds in zip(votes, self._evidence()):
            odds += (
                when(vote == GOOD, adds[GOOD])
                .when(vote == BAD, adds[BAD])
                .otherwise(0.0)
            )
        return (1 + tanh(odds / 2)) / 2


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int],
    rules: int,
    max_iterations: int = 200,
    tolerance: float = 1e-6,
) -> LabelModel:
    """Expectation-maximisation over the number of documents with each pattern of votes."""
    patterns = sorted(pattern_counts)
    counts = [pattern_counts[pattern] for pattern in patterns]
    model = LabelModel(
        _PRIOR_GOOD_SHARE, [_PRIOR_ON_GOOD] * rules, [_PRIOR_ON_BAD] * rules
    )
    posteriors = model.posteriors(patterns)
    for _ in range(max_iterations):
        good = [count * posterior for count, posterior in zip(counts, posteriors)]
        bad = [count - part for count, part in zip(counts, good)]
        model = LabelModel(
            _smoothed_rate(sum(good), sum(counts), _PRIOR_GOOD_SHARE),
            [
                _accuracy(patterns, good, rule, GOOD, _PRIOR_ON_GOOD)
                for rule in range(rules)
            ],
            [
                _accuracy(patterns, bad, rule, BAD, _PRIOR_ON_BAD)
                for rule in range(rules)
            ],
        )
        previous, posteriors = posteriors, model.posteriors(patterns)
        if all(abs(old - new) < tolerance for old, new in zip(previous, posteriors)):
            break
    return model


def _accuracy(
    patterns: Sequence[Sequence[int]],
    weights: Sequence[float],
    rule: int,
    truth: int,
    prior: float,
) -> float:
    right = sum(
        weight for votes, weight in zip(patterns, weights) if votes[rule] == truth
    )
    voted = sum(
        weight for votes, weight in zip(patterns, weights) if votes[rule] != ABSTAIN
    )
    return _smoothed_rate(right, voted, prior)


def _smoothed_rate(hits: float, trials: float, prior: float) -> float:
    return (hits + prior * _PRIOR_DOCUMENTS) / (trials + _PRIOR_DOCUMENTS)
