"""DataFrame operators: cleaning, histories, rates, statistics, profiling, quality and analyses."""
