"""Reference Isolation Forest for validating scores. It shares no code with the library."""

import numpy as np
import pandas as pd


def expected_path_length(n_samples: int) -> float:
    """Return the mean path length of an unsuccessful binary search tree lookup among ``n_samples`` rows."""
    return (
        {0: 0, 1: 0, 2: 1}[n_samples]
        if n_samples < 3
        else 2 * (np.log(n_samples - 1) + 0.5772156649)
        - 2 * (n_samples - 1) / n_samples
    )


def reference_scores(
    features: np.ndarray, train_features: np.ndarray | None = None, seed: int = 0
) -> np.ndarray:
    """Return raw scores for ``features`` from 100 trees fitted on ``train_features`` (default: ``features``)."""
    train_features = features if train_features is None else train_features
    rng = np.random.RandomState(seed)
    sample_size = min(256, len(train_features))
    path_lengths = np.zeros(len(features))

    def accumulate_path_lengths(sample, row_indices, depth):
        splittable_axes = [
            axis for axis in range(sample.shape[1]) if np.ptp(sample[:, axis]) > 0
        ]
        if not splittable_axes or depth >= np.ceil(np.log2(sample_size)):
            path_lengths[row_indices] += depth + expected_path_length(len(sample))
            return
        axis = rng.choice(splittable_axes)
        threshold = rng.uniform(sample[:, axis].min(), sample[:, axis].max())
        for compare in (np.less_equal, np.greater):
            accumulate_path_lengths(
                sample[compare(sample[:, axis], threshold)],
                row_indices[compare(features[row_indices, axis], threshold)],
                depth + 1,
            )

    for _ in range(100):
        accumulate_path_lengths(
            train_features[rng.choice(len(train_features), sample_size, replace=False)],
            np.arange(len(features)),
            0,
        )
    return 2 ** (-path_lengths / 100 / expected_path_length(sample_size))


def rank_correlation(x, y) -> float:
    """Return Spearman's rank correlation coefficient."""
    return np.corrcoef(pd.Series(x).rank(), pd.Series(y).rank())[0, 1]
