"""Incremental UTF-8 decoding of byte streams whose chunks may end mid-character."""

_INITIAL_STATE = (0, range(0))
_CONTINUATION_BYTES = range(0x80, 0xC0)

# The lead bytes whose second byte has a narrower range in well-formed UTF-8.
_SECOND_BYTE_RANGES = {
    0xE0: range(0xA0, 0xC0),
    0xED: range(0x80, 0xA0),
    0xF0: range(0x90, 0xC0),
    0xF4: range(0x80, 0x90),
}


def _next_state(state: tuple[int, range], byte: int) -> tuple[int, range]:
    """Advance by one byte. A state is (bytes left in the character, valid next-byte range)."""
    remaining, allowed = state
    if byte in allowed:
        return (remaining - 1, _CONTINUATION_BYTES) if remaining > 1 else _INITIAL_STATE
    if 0xC2 <= byte <= 0xF4:
        return 1 + (byte >= 0xE0) + (byte >= 0xF0), _SECOND_BYTE_RANGES.get(
            byte, _CONTINUATION_BYTES
        )
    return _INITIAL_STATE


class Utf8StreamDecoder:
    """Emits each character as soon as it is complete, replacing invalid sequences with U+FFFD."""

    def __init__(self):
        self._held = b""

    def feed(self, chunk: bytes) -> str:
        """Return the characters completed by this chunk, buffering any trailing partial one."""
        data = self._held + chunk
        state, start = _INITIAL_STATE, len(data)
        # An incomplete character has at most three bytes, and its lead byte resets the state.
        for i in range(max(0, len(data) - 3), len(data)):
            start = start if data[i] in state[1] else i
            state = _next_state(state, data[i])
        complete_end = len(data) if state is _INITIAL_STATE else start
        self._held = data[complete_end:]
        return data[:complete_end].decode(errors="replace")

    def close(self) -> str:
        """Flush any incomplete character as U+FFFD and reset the decoder for reuse."""
        pending, self._held = self._held, b""
        return "�" if pending else ""
