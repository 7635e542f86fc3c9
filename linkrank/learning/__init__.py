"""Models trained on the link graph, each with an evaluation metric."""
