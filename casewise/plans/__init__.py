"""Named jobs: each composes operators over the input tables of one folder."""
