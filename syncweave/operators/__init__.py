"""DataFrame-to-DataFrame operators of the sync: images, change sets, lookup, merges, audits."""
