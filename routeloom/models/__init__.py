"""Models trained on the route network to impute missing values and recommend routes."""
