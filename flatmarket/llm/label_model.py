"""Learning how far to trust voters that may abstain, without labels (Dawid and Skene, 1979)."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import exp, lit

GOOD, ABSTAIN, BAD = 1, 0, -1

# What is believed before any data: the chance of each vote given the truth, and the share of good documents. A rule
# looks for one kind of flaw, so it seldom objects to a good document but also passes most bad ones. The belief weighs
# as much as a fixed share of the corpus, so the fit does not depend on the corpus size.
_PRIOR_VOTE_PROBABILITIES = {
    GOOD: {GOOD: 0.93, ABSTAIN: 0.05, BAD: 0.02},
    BAD: {GOOD: 0.6, ABSTAIN: 0.1, BAD: 0.3},
}
_PRIOR_GOOD_PROBABILITY = 0.7
_PRIOR_WEIGHT = 0.01

Votes = tuple[int, ...]


@dataclass(frozen=True)
class LabelModel:
    """The share of good documents, and for each rule the chance of each vote given the truth, by (truth, vote)."""

    good_share: float
    vote_chances: Sequence[Mapping[tuple[int, int], float]]

    @classmethod
    def fit(
        cls, patterns: Mapping[Votes, int], n_rules: int, max_rounds: int = 200
    ) -> "LabelModel":
        """Expectation-maximisation, from the number of documents that got each pattern of votes."""
        total = sum(patterns.values())
        shares = {votes: count / total for votes, count in sorted(patterns.items())}
        model, posteriors = cls._maximise({}, {}, n_rules), dict.fromkeys(
            shares, math.inf
        )
        for _ in range(max_rounds):
            previous, posteriors = posteriors, {
                votes: model.posterior(votes) for votes in shares
            }
            if all(abs(posteriors[votes] - previous[votes]) < 1e-7 for votes in shares):
                break
            model = cls._maximise(shares, posteriors, n_rules)
        return model

    @classmethod
    def _maximise(
        cls,
        shares: Mapping[Votes, float],
        posteriors: Mapping[Votes, float],
        n_rules: int,
    ) -> "LabelModel":
        mass = {
            GOOD: _PRIOR_WEIGHT * _PRIOR_GOOD_PROBABILITY,
            BAD: _PRIOR_WEIGHT * (1 - _PRIOR_GOOD_PROBABILITY),
        }
        believed = {
            (truth, vote): mass[truth] * p
            for truth in mass
            for vote, p in _PRIOR_VOTE_PROBABILITIES[truth].items()
        }
        tallies = [dict(believed) for _ in range(n_rules)]
        for votes, share in shares.items():
            for truth, chance in (
                (GOOD, posteriors[votes]),
                (BAD, 1 - posteriors[votes]),
            ):
                mass[truth] += share * chance
                for tally, vote in zip(tallies, votes):
                    tally[truth, vote] += share * chance
        chances = [
            {case: weight / mass[case[0]] for case, weight in tally.items()}
            for tally in tallies
        ]
        return cls(mass[GOOD] / (mass[GOOD] + mass[BAD]), chances)

    def accuracy(self, rule_no: int) -> float:
        """The estimated chance that a rule is right when it votes."""
        chances = self.vote_chances[rule_no]
        prior = {GOOD: self.good_share, BAD: 1 - self.good_share}
        right, wrong = (
            sum(prior[truth] * chances[truth, sign * truth] for truth in prior)
            for sign in (1, -1)
        )
        return right / (right + wrong)

    def posterior(self, votes: Votes) -> float:
        """The chance that a document with these votes is good."""
        log_odds = self._prior_log_odds + sum(
            self._evidence(rule_no, vote) for rule_no, vote in enumerate(votes)
        )
        return 1 / (1 + math.exp(-log_odds))

    def posterior_column(self, votes: Column) -> Column:
        """``posterior`` of an array of votes, as an expression."""
        log_odds = lit(self._prior_log_odds)
        for rule_no in range(len(self.vote_chances)):
            evidence = lit(
                [self._evidence(rule_no, vote) for vote in (BAD, ABSTAIN, GOOD)]
            )
            log_odds += evidence[votes[rule_no] - BAD]
        return 1 / (1 + exp(-log_odds))

    @property
    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _evidence(self, rule_no: int, vote: int) -> float:
        chances = self.vote_chances[rule_no]
        return math.log(chances[GOOD, vote] / chances[BAD, vote])
