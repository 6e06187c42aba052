"""Analytics operators, implemented as DataFrame transformations. None of them reads or writes tables."""
