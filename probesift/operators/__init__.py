"""DataFrame operators: dictionary, preparation, metrics, profiles, encoding, rankings, report history."""
