"""Build classic NetCDF files for the tests."""

import io
import struct
import zipfile

import numpy as np

TYPE_CODES = {"int16": 3, "int32": 4, "float32": 5, "float64": 6}


def build_netcdf(variables, version=1, unlimited=None):
    """Serialize ``variables``, a mapping of name to (dimensions, values, attributes), as NetCDF."""
    dim_sizes = {}
    for dims, values, _ in variables.values():
        dim_sizes.update(zip(dims, values.shape))
    record_vars = [
        name for name, (dims, _, _) in variables.items() if dims[:1] == (unlimited,)
    ]
    blocks = [
        (name, variable[1])
        for name, variable in variables.items()
        if name not in record_vars
    ]
    for record in range(dim_sizes.get(unlimited, 0)):
        blocks += [
            (name, variables[name][1][record : record + 1]) for name in record_vars
        ]
    body, offsets = b"", {}
    for name, values in blocks:
        offsets.setdefault(name, len(body))
        body += _pack_array(values)

    def build_header(header_size):
        var_entries = [
            _pack_string(name)
            + _pack_ints(len(dims), *map(list(dim_sizes).index, dims))
            + _pack_list(
                12,
                [
                    _pack_string(key) + _pack_attribute(value)
                    for key, value in attributes.items()
                ],
            )
            + _pack_ints(TYPE_CODES[values.dtype.name], 0)
            + (header_size + offsets[name]).to_bytes(4 * version, "big")
            for name, (dims, values, attributes) in variables.items()
        ]
        dim_entries = [
            _pack_string(name) + _pack_ints(0 if name == unlimited else n)
            for name, n in dim_sizes.items()
        ]
        preamble = b"CDF" + bytes([version]) + _pack_ints(dim_sizes.get(unlimited, 0))
        return (
            preamble
            + _pack_list(10, dim_entries)
            + _pack_list(0, [])
            + _pack_list(11, var_entries)
        )

    return build_header(len(build_header(0))) + body


def build_month_file(first_hour, lon=0.0, **series):
    """Build a NetCDF file with an hourly series per variable at one grid point on the equator."""
    dims = ("time", "latitude", "longitude")
    num_hours = len(next(iter(series.values())))
    variables = {
        "time": (
            dims[:1],
            np.arange(float(num_hours)),
            {"units": f"hours since {first_hour}"},
        ),
        "latitude": (dims[1:2], np.zeros(1), {}),
        "longitude": (dims[2:], np.full(1, lon), {}),
    }
    for name, values in series.items():
        variables[name] = dims, np.array(values, float).reshape(-1, 1, 1), {}
    return build_netcdf(variables)


def build_zip(**members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name.replace("_", "."), content)
    return buffer.getvalue()


def _pack_ints(*numbers):
    return struct.pack(f">{len(numbers)}i", *numbers)


def _pad_bytes(raw):
    return raw + bytes(-len(raw) % 4)


def _pack_string(text):
    return _pack_ints(len(text)) + _pad_bytes(text.encode())


def _pack_array(values):
    return _pad_bytes(values.astype(values.dtype.newbyteorder(">")).tobytes())


def _pack_list(tag, items):
    return _pack_ints(tag if items else 0, len(items)) + b"".join(items)


def _pack_attribute(value):
    if isinstance(value, str):
        return _pack_ints(2) + _pack_string(value)
    value = np.atleast_1d(value)
    return _pack_ints(TYPE_CODES[value.dtype.name], 1) + _pack_array(value)
