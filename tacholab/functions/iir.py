"""Band-pass and notch IIR filters, applied to one tile of samples.

Filters use state-space form, which stays accurate when a low cut-off clusters the poles near 1 and polynomial
coefficients lose precision. Samples are processed in blocks with matrix products, avoiding a per-sample Python loop.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_BLOCK_SIZE = 64
# The upper cut-off is capped at this fraction of the Nyquist frequency.
NYQUIST_MARGIN = 0.99


def get_pad_length(n_poles: int) -> int:
    """Return the padding added to each end of a signal before filtering: three times the number of coefficients."""
    return 3 * (n_poles + 1)


class ZeroPhaseFilter:
    """The bilinear transform of the analog system `x' = Ax + Bu, y = Cx + Du`, whose DC gain must be D."""

    def __init__(self, a: np.ndarray, b: np.ndarray, c: np.ndarray, d: float):
        identity = np.eye(len(a))
        transition = np.linalg.solve(identity - a, identity + a)
        input_gain = np.linalg.solve(identity - a, b)
        powers = [identity]
        for _ in range(_BLOCK_SIZE):
            powers.append(transition @ powers[-1])
        self._across_block = powers.pop().T
        self._state_to_output = (c @ (transition + identity) @ np.array(powers)).T
        self._input_to_state = np.array(powers[::-1]) @ input_gain
        impulse_response = np.concatenate(
            [[d + c @ input_gain], (input_gain @ self._state_to_output)[:-1]]
        )
        delay = np.arange(_BLOCK_SIZE) - np.arange(_BLOCK_SIZE)[:, None]
        self._input_to_output = np.triu(impulse_response[delay])
        self._constant_gain = d
        self._step = transition
        self._steady_state = np.linalg.solve(identity - transition, input_gain)
        self._reflected = get_pad_length(len(a))

    def __call__(self, signal: np.ndarray) -> np.ndarray:
        """Filter forward and then backward, with both ends padded by odd reflection."""
        padded = np.pad(signal, self._reflected, mode="reflect", reflect_type="odd")
        filtered = self._from_steady_state(self._from_steady_state(padded)[::-1])[::-1]
        return filtered[self._reflected : -self._reflected]

    def resumed(
        self,
        segment: np.ndarray,
        initial_states: Sequence[np.ndarray | None],
        boundary_offsets: Sequence[int],
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Filter a segment of a longer signal, given the initial states of the forward and backward passes.

        An initial state is None at an edge of the full signal. Also returns each pass's state after `boundary_offsets`
        samples of the segment, as a matrix whose last column is that state and whose other columns are its Jacobian
        with respect to the initial state.
        """
        left_pad, right_pad = (
            self._reflected if state is None else 0 for state in initial_states
        )
        signal = np.pad(
            segment, (left_pad, right_pad), mode="reflect", reflect_type="odd"
        )
        boundary_states = []
        for initial_state, count in zip(
            initial_states, np.add(boundary_offsets, (left_pad, right_pad))
        ):
            state = (
                signal[0] * self._steady_state
                if initial_state is None
                else initial_state
            )
            transition = np.linalg.matrix_power(self._step, count)
            _, forced_state = self._one_pass(
                np.pad(signal[:count], (_BLOCK_SIZE - count % _BLOCK_SIZE, 0)),
                np.zeros_like(state),
            )
            boundary_states.append(
                np.column_stack(
                    [
                        transition * (initial_state is not None),
                        transition @ state + forced_state,
                    ]
                )
            )
            signal = self._one_pass(signal, state)[0][::-1]
        return signal[left_pad : len(signal) - right_pad], boundary_states

    def _from_steady_state(self, signal: np.ndarray) -> np.ndarray:
        """Run one causal pass, starting from the steady state for the first sample."""
        output, _ = self._one_pass(signal - signal[0], np.zeros(len(self._step)))
        return output + signal[0] * self._constant_gain

    def _one_pass(
        self, signal: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one causal pass from `state` and return the output and the state at the end of the last block."""
        blocks = np.zeros((-(-len(signal) // _BLOCK_SIZE), _BLOCK_SIZE))
        blocks.ravel()[: len(signal)] = signal
        # Compute each block's contribution to the state, then accumulate with a recursive-doubling prefix scan.
        states = np.vstack([state, blocks @ self._input_to_state])
        transition = self._across_block
        stride = 1
        while stride < len(states):
            states[stride:] += states[:-stride] @ transition
            transition = transition @ transition
            stride = 2 * stride
        output = blocks @ self._input_to_output + states[:-1] @ self._state_to_output
        return output.ravel()[: len(signal)], states[-1]


def butterworth_band(
    low_hz: float, high_hz: float, order: int, fs_hz: float
) -> ZeroPhaseFilter:
    """Design a Butterworth band-pass with `2 * order` poles and pre-warped edges, as a cascade of resonators."""
    low, high = np.tan(
        np.pi * np.array([low_hz, min(high_hz, NYQUIST_MARGIN * fs_hz / 2)]) / fs_hz
    )
    bandwidth = high - low
    half_poles = (
        np.exp(1j * np.pi * (2 * np.arange(order // 2) + order + 1) / (2 * order))
        * bandwidth
        / 2
    )
    offsets = np.sqrt(half_poles**2 - low * high)
    resonators = [
        (abs(pole), -2 * pole.real)
        for pole in np.concatenate([half_poles + offsets, half_poles - offsets])
    ]
    if order % 2:
        resonators.append((np.sqrt(low) * np.sqrt(high), bandwidth))

    a = np.zeros((2 * order, 2 * order))
    b = np.zeros(2 * order)
    c = np.zeros(2 * order)
    b[0] = c[-2] = 1.0
    for row, (frequency, damping) in zip(range(0, 2 * order, 2), resonators):
        a[row : row + 2, row : row + 2] = [[-damping, -frequency], [frequency, 0.0]]
        if row:
            a[row, row - 2] = bandwidth
    return ZeroPhaseFilter(a, b * bandwidth, c, 0.0)


def notch(mains_hz: float, quality: float, fs_hz: float) -> ZeroPhaseFilter:
    """Design a second-order notch filter with a bandwidth of `mains_hz / quality`."""
    frequency = np.tan(np.pi * mains_hz / fs_hz)
    damping = np.tan(np.pi * mains_hz / fs_hz / quality) * (1 + frequency**2)
    a = np.array([[-damping, -frequency], [frequency, 0.0]])
    return ZeroPhaseFilter(a, np.array([damping, 0.0]), np.array([-1.0, 0.0]), 1.0)
