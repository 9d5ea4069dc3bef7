"""Overlap bounds implied by a Jaccard threshold, in exact integer arithmetic."""

from fractions import Fraction
from typing import NamedTuple


class Threshold(NamedTuple):
    """A Jaccard threshold of ``above / below``. Checks accept scalars, arrays and Spark columns."""

    above: int
    below: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        """Create a rational threshold from a decimal such as 0.8."""
        if not 0 < similarity <= 1:
            raise ValueError("The similarity must be above 0 and at most 1.")
        return cls(*Fraction(similarity).limit_denominator(10**6).as_integer_ratio())

    def is_met(self, overlap, size, other_size):
        """Return whether two sets with the given sizes and overlap meet the threshold."""
        return overlap * (self.above + self.below) >= (size + other_size) * self.above

    def is_within_reach(self, overlap, size):
        """Return whether a set of this size could meet the threshold with the given overlap."""
        return overlap * self.below >= size * self.above
