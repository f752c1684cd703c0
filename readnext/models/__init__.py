"""Models of the user-item rating matrix that treat missing ratings as observed zeros."""
