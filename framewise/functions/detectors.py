"""The interface that object detectors plug into.

A detector factory `make_detector()` returns an object with `names` (class id
to name) and a call `detect(frame)` from a height x width x 3 B,G,R uint8
array to a list of (x1, y1, x2, y2, confidence, class_id) in the detector's
own output order. Thresholds and overlap suppression belong to the detector.
The factory runs once per Spark task, so a model loads once per task.
"""

from __future__ import annotations

from typing import Protocol

import numpy as np

Box = tuple[float, float, float, float, float, int]


class Detector(Protocol):
    names: dict[int, str]

    def detect(self, frame: np.ndarray) -> list[Box]: ...


def to_bgr(pixels: bytes, width: int, height: int, channels: int) -> np.ndarray:
    """A frame as height x width x 3 B,G,R; grey is repeated, alpha dropped."""
    img = np.frombuffer(pixels, dtype=np.uint8, count=width * height * channels)
    img = img.reshape(height, width, channels)
    if channels == 1:
        return np.repeat(img, 3, axis=2)
    return img[:, :, :3]
