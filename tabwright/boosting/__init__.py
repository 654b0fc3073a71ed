"""Second-order gradient-boosted trees for binary labels (Chen and Guestrin, KDD 2016)."""
