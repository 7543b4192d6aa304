"""DataFrame-to-DataFrame operators over the stored model; none triggers an action."""
